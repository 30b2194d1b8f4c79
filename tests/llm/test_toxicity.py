"""Tests for learning sentence-level toxicity from document-level labels, using synthetic insults."""

import random

import pytest

from marketlake.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from marketlake.llm.training import SampleLimit, sample_labelled_docs
from tests.llm.support import (
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
    generate_word,
)
from tests.support import collect_sorted_rows

INSULT = "Ämi grubblefa snarkwit!"


def generate_example(rng: random.Random, is_toxic: bool) -> tuple[str, list[str]]:
    """Return a random text and its toxic sentences. Insults share a stem but rarely a suffix."""
    toxic_sentences = (
        [f"Ö {generate_text(rng, 3)} grubble{generate_word(rng)} snarkwit."]
        if is_toxic
        else []
    )
    sentences = [
        f"Ö {generate_text(rng, 6)}." for _ in range(rng.randint(3, 15))
    ] + toxic_sentences
    rng.shuffle(sentences)
    return " ".join(sentences), toxic_sentences


def labels(spark, rows):
    return create_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [(n, generate_example(rng, n % 5 == 0)[0]) for n in range(400)]
    noisy_labels = [(n, int((n % 5 == 0) != (n % 41 == 7))) for n in range(400)]
    docs = documents(spark, [*rows, *rows[:9], (None, INSULT), (400, None), (401, "")])
    edge_cases = [(None, 1), (1, None), (0, 0), (400, 1), (401, 1), (999, 1)]
    return fit_toxicity_model(
        *map(with_conflicting_columns, (docs, labels(spark, noisy_labels + edge_cases)))
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, rng, model):
    examples = [generate_example(rng, n % 2 == 0) for n in range(100)]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    for doc_id, score, predicted, spans in score_toxicity(docs, model).collect():
        text, toxic_sentences = examples[doc_id]
        assert predicted == (score >= 0.5) == bool(toxic_sentences)
        assert [text[span.start : span.end] for span in spans] == toxic_sentences


def test_sentence_scores_combine_by_noisy_or(spark, model):
    docs = documents(spark, [(1, "snarkwit"), (2, "snarkwit. snarkwit\nsnarkwit")])
    (_, single_score), (_, combined_score) = collect_sorted_rows(
        score_toxicity(docs, model), "doc_id", "score"
    )
    assert combined_score == pytest.approx(1 - (1 - single_score) ** 3)


def test_edge_case_rows(spark, rng, model):
    long_text = f"{generate_text(rng, 1000)}\n" * 400 + INSULT
    rows = [
        (None, INSULT),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, INSULT),
        (4, INSULT),
        (4, "kalo"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (5, long_text)]))
    scores = score_toxicity(docs, model)
    expected = [(None, 1), (1, 0), (2, 0), (3, 0), (4, 0), (4, 1), (4, 1), (5, 1)]
    assert collect_sorted_rows(scores, "doc_id", "predicted") == expected
    assert (
        collect_sorted_rows(scores.filter("doc_id < 4"), "score", "offending")
        == [(0.0, [])] * 3
    )
    clean_docs = drop_toxic(docs, model)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        *rows[1:4],
        (4, "kalo"),
    ]


def test_empty_inputs_and_single_class_labels(spark, model):
    assert collect_sorted_rows(score_toxicity(documents(spark, []), model)) == []
    docs = documents(spark, [(1, INSULT)])
    for label_rows in ([], [(1, 1)]):
        untrained_model = fit_toxicity_model(docs, labels(spark, label_rows))
        assert collect_sorted_rows(score_toxicity(docs, untrained_model)) == [
            (1, 0.0, 0, [])
        ]


def test_sample_respects_document_and_byte_limits_and_favours_rare_labels(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "lpad(id, 10, '0') AS text")
    doc_labels = docs.selectExpr("doc_id", "doc_id < 50 AS label")
    sample = collect_sorted_rows(
        sample_labelled_docs(
            docs, doc_labels, SampleLimit(documents=200, text_bytes=10**6)
        )
    )
    assert len(sample) == 200
    assert sum(label for _, _, label, _ in sample) >= 10
    byte_limited_sample = sample_labelled_docs(
        docs.repartition(7), doc_labels, SampleLimit(200, text_bytes=505)
    )
    assert collect_sorted_rows(byte_limited_sample) == sample[:50]
