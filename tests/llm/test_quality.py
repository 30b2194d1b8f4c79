"""Tests that quality metrics match a Python reference and compression bands separate prose from synthetic junk."""

import base64
import re
from collections import Counter

import zstandard

from marketlake.llm.quality import (
    COUNT_COLUMNS,
    CompressionBand,
    QualityRules,
    evaluate_quality,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def brute_force_quality_metrics(text: str | None) -> tuple:
    text, pattern = text or "", r"[^\x20\x09-\x0d]+"
    words = re.findall(pattern, text)
    lines = [line for line in text.split("\n") if re.search(pattern, line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def generate_noise(rng, n_words: int) -> str:
    return " ".join(
        base64.b64encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def test_counts_match_brute_force_on_edge_case_rows(spark, rng):
    fragments = [
        "a ",
        "a ",
        "a ",
        "é\n",
        "b\r\n",
        "\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
        "<#>",
        "😀 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    text_at_threshold = f"a b c d e {generate_text(rng, 40)} a b c d e"
    rows = [
        *enumerate(
            [*texts, None, text_at_threshold, f"{generate_text(rng, 1000)}\n" * 320]
        )
    ]
    rows = [(None, "x"), (0, texts[0]), *rows]
    result = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows]
    assert (
        collect_sorted_rows(result, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    )
    assert result.filter("base_failed AND kept").isEmpty()


def test_keeps_prose_and_rejects_low_quality_text_with_reason(spark, rng):
    def generate_boilerplate(n_words: int) -> str:
        return " ".join(
            f"click-here-to-see-the-whole-item-number-{n}" for n in range(n_words)
        )

    cases = [(generate_text(rng, size), None) for size in (10, 30, 100, 1000, 30_000)]
    cases += [
        (None, "few_words"),
        (generate_text(rng, 9), "few_words"),
        ("buy it " * 50, "repeated_words"),
    ]
    cases += [
        (generate_boilerplate(200), "repetitive"),
        (generate_noise(rng, 100), "incompressible"),
    ]
    cases += [(f"{generate_noise(rng, 200)} {generate_boilerplate(150)}", "bad_chunks")]
    result = evaluate_quality(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    expected = [(n, reason is None, reason) for n, (_, reason) in enumerate(cases)]
    assert collect_sorted_rows(result, "doc_id", "kept", "reason") == expected


def test_compression_thresholds_depend_on_length_and_are_inclusive(spark, rng):
    text = generate_text(rng, 40)
    ratio = len(zstandard.ZstdCompressor(level=3).compress(text.encode())) / len(text)
    rules = QualityRules(
        bands=(
            CompressionBand(len(text), ratio, ratio),
            CompressionBand(len(text) + 1, 0.0, 0.1),
        )
    )
    result = evaluate_quality(
        documents(spark, [(1, text[1:]), (2, text), (3, f"{text}.")]), rules
    )
    assert collect_sorted_rows(result, "doc_id", "kept") == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_empty_input(spark):
    assert collect_sorted_rows(evaluate_quality(documents(spark, []))) == []
