"""Tests for column expressions on string and timestamp edge cases."""

import math
from datetime import timedelta, timezone

from pyspark.sql.functions import col, lit, when

from marketlake import schemas
from marketlake.functions import documents, keywords, parsing, stats, times
from marketlake.session import create_small_dataframe
from tests.support import parse_timestamp


def evaluate(spark, function, inputs, data_type=schemas.STRING) -> dict:
    df = create_small_dataframe(
        spark, [(value,) for value in inputs], schemas.struct(value=data_type)
    )
    return dict(
        zip(inputs, [row[0] for row in df.select(function(col("value"))).collect()])
    )


def test_timestamps_are_parsed_as_utc(spark):
    cases = {
        "2022-01-01 00:03:12.345": parse_timestamp("2022-01-01 00:03:12.345"),
        " 2022-01-01T00:03:12.345678 ": parse_timestamp("2022-01-01 00:03:12.345678"),
        "2022-01-01": parse_timestamp("2022-01-01"),
        "2021-03-14 02:30:00": parse_timestamp("2021-03-14 02:30"),
        "2022-01-01T05:00:00Z": parse_timestamp("2022-01-01 05:00"),
        "2022-01-01 05:00:00+02:00": parse_timestamp("2022-01-01 03:00"),
        "2021-11-07 01:30:00.5-05:00": parse_timestamp("2021-11-07 06:30:00.5"),
        **dict.fromkeys(
            ["NaT", "", "1500", "12:00:00", "now", "2022-02-30", "20220-01-01", None]
        ),
    }
    assert evaluate(spark, parsing.parse_timestamp, cases) == cases


def test_parse_double_handles_special_and_invalid_values(spark):
    cases = {"1.50": 1.5, " 1.2e-05 ": 1.2e-5, "-1": -1.0, "inf": math.inf}
    cases |= dict.fromkeys(["1,204.5", "n/a", "--", "", " ", None])
    assert evaluate(spark, parsing.parse_double, cases) == cases
    assert math.isnan(evaluate(spark, parsing.parse_double, ["NaN"])["NaN"])


def test_parse_int_truncates_toward_zero(spark):
    cases = {"57": 57, "57.0": 57, " 57.9 ": 57, "-0.9": 0, "2147483647.5": 2**31 - 1}
    cases |= dict.fromkeys(["<1", "NaN", "inf", "2147483648", "-3e9", "", None])
    assert evaluate(spark, parsing.parse_int, cases) == cases


def test_marker_to_null_requires_exact_match(spark):
    cases = {" N/A": " N/A", "none": "none", " ": " "} | dict.fromkeys(
        parsing.MISSING_MARKERS
    )
    assert evaluate(spark, parsing.marker_to_null, cases) == cases


def test_timestamps_truncate_to_hour_regardless_of_session_time_zone(spark):
    timestamps = [
        "2021-03-14 02:59:59.999",
        "2021-11-07 01:30",
        "1969-12-31 23:30",
        "2022-01-01",
    ]
    cases = {
        parse_timestamp(text): parse_timestamp(text).replace(
            minute=0, second=0, microsecond=0
        )
        for text in timestamps
    }

    def truncate_to_hour(timestamp):
        return times.hour_start(times.to_epoch_hours(timestamp))

    assert evaluate(spark, truncate_to_hour, cases, schemas.TIMESTAMP) == cases


def test_epoch_conversions(spark):
    paris_time = parse_timestamp("2022-01-01 01:00:00.999").replace(
        tzinfo=timezone(timedelta(hours=1))
    )
    row = spark.range(1).select(
        times.from_epoch_millis(lit(1_640_995_200_123)),
        times.to_epoch_seconds(times.utc(paris_time)),
        times.to_epoch_micros(times.utc(paris_time)),
    )
    assert row.first() == (
        parse_timestamp("2022-01-01 00:00:00.123"),
        1_640_995_200,
        1_640_995_200_999_000,
    )


def test_new_years_day_can_fall_in_iso_week_of_previous_year(spark):
    parts = times.calendar_parts(times.utc(parse_timestamp("2022-01-01 02:00")))
    row = spark.range(1).withColumns(parts).drop("id").first()
    assert row.asDict() == {
        "hour": 2,
        "day": 1,
        "week": 52,
        "month": 1,
        "year": 2022,
        "weekday": 7,
    }


def test_keywords(spark):
    cases = {"a b": ["a b token", "a b coin"], None: [None, None]}
    assert evaluate(spark, keywords.build_keywords, cases) == cases
    cases = {
        "xtoken coin": "coin",
        "x token": "token",
        "x TOKEN": "other",
        "token": "other",
    }
    assert evaluate(spark, keywords.keyword_type, cases) == cases
    key = keywords.file_key(
        lit("alpha"), lit("a b token"), times.utc(parse_timestamp("2021-06-01"))
    )
    assert spark.range(1).select(key).first()[0] == "alpha-abtoken-2021-6-1"


def test_decode_json_requires_single_complete_value(spark):
    # The malformed bodies are synthetic.
    malformed = [
        '{"id": "a"',
        '{"id": "a"} x',
        '{"id": "a"}}',
        '{"id": "a"}{"id": "b"}',
        "{'id': 1}",
    ]
    cases = {'{"id": "a"}': (("a",), True), "[1]": (None, True), " null ": (None, True)}
    malformed += [
        '{"id":"a"},"x":1',
        '{"id":"a"},"is_json":true} <html>',
        '{"id":"a"}] x',
        "1,2",
    ]
    cases |= dict.fromkeys([*malformed, "", None])
    schema = schemas.string_schema("id")
    assert (
        evaluate(spark, lambda body: documents.decode_json(body, schema), cases)
        == cases
    )


def test_decode_json_nulls_type_mismatches_and_allows_duplicate_keys(spark):
    cases = {
        '{"prices":[[1000,"x"],[2000,3]],"a":1,"a":2}': [[1000, None], [2000, 3]],
        '{"prices":[[1000,2],7,[2000,true]],"a":1,"a":2}': [
            [1000, 2],
            None,
            [2000, None],
        ],
        '{"prices":[[1000,0.1],[2000,true]]}': [[1000, 0.1], [2000, None]],
        '{"prices":[[1000,2]],"is_json":true} <html>': None,
        '{"prices":"[[1000,2]]"}': None,
    }

    def decode_prices(body):
        return documents.decode_json(body, schemas.CHART_BODY)["document"]["prices"]

    assert evaluate(spark, decode_prices, cases) == cases


def test_correlation_with_constant_is_null_across_partitions(spark):
    df = spark.range(0, 999, numPartitions=7).withColumn("flat", lit(0.1))
    x = col("id").cast("double")
    assert df.agg(stats.correlation(x, col("flat"))).first()[0] is None
    assert math.isclose(df.agg(stats.correlation(x, when(x > 9, -x))).first()[0], -1)
