"""End-to-end tests for pipeline stages and queries on sample data. Injected texts and insults are synthetic."""

import zlib

import pandas as pd
import pytest

import corpus_pipeline
from marketlake.llm import queries
from marketlake.llm.tables import TABLES
from marketlake.sources.files import materialize
from tests.llm.support import (
    replace_random_words,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def write_folder(spark, path, **tables: list[tuple]) -> str:
    for name, schema in TABLES.items():
        create_df(spark, tables.get(name, []), schema).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_removes_expected_documents_and_preserves_clean_ones(
    spark, rng, tmp_path
):
    item = generate_text(rng, 25)
    footer = generate_text(rng, 60)
    texts = {
        n: f"{generate_text(rng, 50)}.\n{generate_text(rng, 50)}." for n in range(150)
    }
    toxic_texts = {
        n: f"{generate_text(rng, 50)}. You grubbling snarkwit." for n in range(150, 190)
    }
    texts |= toxic_texts | {
        200: texts[0],
        201: f"{generate_text(rng, 30)}\n{footer}",
        202: f"Own words.\n{replace_random_words(rng, footer, 1)}",
        203: replace_random_words(rng, texts[1].replace("\n", " "), 1),
        204: f"{generate_text(rng, 40)} {replace_random_words(rng, item, 2)} {generate_text(rng, 40)}",
        205: None,
        206: "",
        207: generate_text(rng, 20_000),
        None: generate_text(rng, 30),
    }
    rows = [
        (n, text, None, "web", len(text) if text else None) for n, text in texts.items()
    ]
    labels = [(n, 1, int(n in toxic_texts)) for n in range(180)]
    data_dir = write_folder(spark, tmp_path, labels=labels, benchmark=[(1, item)])
    docs = input_docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[5]], TABLES["documents"])
    )

    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        removed_ids[name] = [
            n
            for (n,) in collect_sorted_rows(
                stage_input[["doc_id"]].exceptAll(docs[["doc_id"]])
            )
        ]
    assert removed_ids == {
        "toxicity": list(toxic_texts),
        "line_dedup": [200],
        "jaccard_join": [5, 203],
        "decontamination": [204],
    }
    changed_rows = set(
        collect_sorted_rows(docs, "doc_id", "text", "lang", "source", "n_chars")
    ) - set(rows)
    assert changed_rows == {(202, "Own words.", None, "web", 10)}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_sorted_rows(
        pieces.where("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    corpus_pipeline.main(
        ["--data", write_folder(spark, tmp_path), "--output", f"{tmp_path}/out"]
    )
    pieces = spark.read.parquet(f"{tmp_path}/out")
    assert "token_ids" in pieces.columns and pieces.isEmpty()


@pytest.mark.parametrize(
    "query, table, truth, guess, holdout, accuracy",
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", (0, 5), 0.95),
        (queries.document_languages, "documents", "lang", "lang_pred", (2, 4), 0.99),
    ],
    ids=["toxicity", "language"],
)
def test_predicts_holdout_without_label_leakage(
    spark, data_dirs, tmp_path, query, table, truth, guess, holdout, accuracy
):
    tables = {n: pd.read_parquet(f"{data_dirs['sample']}/{n}.parquet") for n in TABLES}
    predictions = query(spark, data_dirs["sample"])
    holdout_pdf = (
        predictions.toArrow().to_pandas().merge(tables[table]).query("held_out")
    )
    assert {
        zlib.crc32(str(doc_id).encode()) % holdout[1] for doc_id in holdout_pdf.doc_id
    } == {holdout[0]}
    assert (holdout_pdf[truth] == holdout_pdf[guess]).mean() >= accuracy

    tables[table].loc[tables[table].doc_id.isin(holdout_pdf.doc_id), truth] = (
        holdout_pdf[truth].max()
    )
    for name, pdf in tables.items():
        pdf.to_parquet(tmp_path / f"{name}.parquet")
    assert collect_sorted_rows(
        query(spark, tmp_path), "doc_id", "score"
    ) == collect_sorted_rows(predictions, "doc_id", "score")


def test_shard_manifest_checksums_every_text(spark, tmp_path):
    rows = [(1, "é", None, None, None), (2, None, None, None, None)]
    manifest = queries.shard_manifest(
        spark, write_folder(spark, tmp_path, documents=rows)
    )
    assert collect_sorted_rows(manifest.drop("shard")) == [
        (1, 3, zlib.crc32("é".encode()), "bytes", 0, None),
        (2, 1, 0, "bytes", 0, None),
    ]
