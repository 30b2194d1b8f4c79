"""Tests for word-level CRF labelling of code-switched text, using three synthetic languages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from marketlake.llm.language import (
    fit_language_model,
    forward_backward,
    identify_languages,
)
from tests.llm.support import (
    SYLLABLES,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def create_labelled_df(spark, rows):
    return create_df(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_cases = [
        rows[0],
        (None, "kalo", "dd"),
        (70, None, "dd"),
        (71, "123", "dd"),
        (72, "kalo", None),
    ]
    return fit_language_model(
        with_conflicting_columns(create_labelled_df(spark, rows + edge_cases))
    )


def test_forward_backward_equals_summing_over_all_labellings():
    random = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 3])
    emissions = random.normal(size=(12, 3))
    transitions = random.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    offset = 0
    for length in lengths[lengths > 0]:
        word_indices, paths = np.arange(offset, offset + length), list(
            product(range(3), repeat=length)
        )
        scores = [
            emissions[word_indices, p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[word_indices, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
        offset += length
    result = forward_backward(emissions, transitions, lengths)
    np.testing.assert_allclose(result[0], marginals)
    np.testing.assert_allclose(result[1], transition_counts)


def test_fitted_model_favours_same_language_transitions(model):
    assert model.languages == tuple(SYLLABLES)
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_detects_exact_language_boundaries_in_unseen_text(spark, rng, model):
    lang_orders = [rng.sample(list(SYLLABLES), 3) for _ in range(30)]
    segments = [
        [(generate_text(rng, n, lang), lang) for n, lang in zip((5, 20, 4), order)]
        for order in lang_orders
    ]
    texts = [" - ".join(text for text, _ in doc_segments) for doc_segments in segments]
    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    for doc_id, lang, score, spans in predictions.collect():
        assert (lang, score) == (
            lang_orders[doc_id][1],
            pytest.approx(20 / 29, abs=0.02),
        )
        assert [(texts[doc_id][s.start : s.end], s.lang) for s in spans] == segments[
            doc_id
        ]


def test_edge_case_rows(spark, rng, model):
    long_text = f"{generate_text(rng, 10_000, 'aa')} {generate_text(rng, 30_000, 'bb')}"
    rows = [
        (None, "kalomi"),
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (4, "жико"),
        (4, "жико"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (5, long_text)]))
    predictions = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [(doc_id, lang, round(score, 2)) for doc_id, lang, score in predictions] == [
        *[(None, "aa", 1), (1, "und", 0), (2, "und", 0), (3, "und", 0)],
        *[(4, "cc", 1), (4, "cc", 1), (5, "bb", 0.75)],
    ]


def test_empty_inputs_and_single_language(spark, model):
    assert collect_sorted_rows(identify_languages(documents(spark, []), model)) == []
    docs = documents(spark, [(1, "kalo")])
    for training_rows, expected in (
        ([], ("und", 0.0)),
        ([(1, "ge", "bb")], ("bb", 1.0)),
    ):
        predictions = identify_languages(
            docs, fit_language_model(create_labelled_df(spark, training_rows))
        )
        assert collect_sorted_rows(predictions, "lang_pred", "score") == [expected]
