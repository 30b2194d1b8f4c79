"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, character n-grams and lexicon membership, and learned
transition scores favour the same label for adjacent words. Forward-backward computes per-word
language probabilities, so code-switched text is split into single-language spans.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketlake.llm.batches import make_text_udf
from marketlake.llm.ragged import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sums,
    to_lists,
    to_structs,
)
from marketlake.llm.training import SampleLimit, sample_labelled_docs, minimize
from marketlake.llm.words import Words, extract_spelling_features, hash_strings

UNDETERMINED = "und"
FEATURE_BITS = 17
AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (1, 2, 3)
SAMPLE_LIMIT = SampleLimit(documents=10_000, text_bytes=4 << 20)

_RESULT_SCHEMA = """struct<
    lang_pred: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"""
_NON_LETTER_PATTERN = r"^\PL+|[^\pL\pM]+"
_MIN_LEXICON_COUNT = 3
_STEPS = 120
_CHAINS_PER_STEP = 192
_SPANS_PER_CHAIN = 2
_MAX_SPAN_WORDS = 24
_WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF whose labels are ``languages``.

    ``weights`` has one column per language and one row per hashed feature, followed by one row per
    lexicon. ``lexicons`` holds the hashes of each language's common words. ``transitions[i, j]``
    scores a transition from language ``i`` to language ``j``. Each language takes about 0.5 MB.
    """

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    docs: DataFrame, limit: SampleLimit = SAMPLE_LIMIT
) -> LanguageModel:
    """Fit a model on monolingual documents labelled by their ``lang`` column.

    Code-switched examples are synthesized by concatenating spans from different documents. Whole
    texts are sampled up to ``limit``. Rows with a null id, text or language, or with no letters,
    are skipped.
    """
    sample = sample_labelled_docs(
        docs, docs.select("doc_id", col("lang").alias("label")), limit
    )
    sample = sample.toArrow().sort_by("place")
    words = Words.split(sample["text"].combine_chunks()).folded(_NON_LETTER_PATTERN)
    lengths = np.diff(words.offsets)
    languages, labels = np.unique(
        sample["label"].to_numpy()[lengths > 0], return_inverse=True
    )
    labels = np.repeat(labels, lengths[lengths > 0])
    hashes = hash_strings(words.vocabulary)
    counts = [
        np.bincount(words.codes[labels == label]) for label in range(len(languages))
    ]
    untrained = LanguageModel(
        languages=tuple(languages),
        lexicons=tuple(
            hashes[np.flatnonzero(count >= _MIN_LEXICON_COUNT)] for count in counts
        ),
        weights=np.zeros(
            ((1 << FEATURE_BITS) + len(languages), len(languages)), np.float32
        ),
        transitions=np.zeros((len(languages), len(languages)), np.float32),
    )
    return _train(untrained, words, labels) if len(languages) > 1 else untrained


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, dominant language ``lang_pred``, ``score`` and ``spans``.

    The score is the expected fraction of words in the dominant language; ties go to the name that
    sorts first. Each span is a run of words with the same most likely ``lang``, covering code
    points ``[start, end)``. Each text is scored as one sequence regardless of length. Texts that
    are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ids are passed through, so they may be null or duplicated. Other columns are ignored.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))
    predict_udf = make_text_udf(
        lambda texts: _predict_languages(texts, LanguageModel(**model_bc.value)),
        _RESULT_SCHEMA,
    )
    return docs.select("doc_id", predict_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and expected transition counts.

    ``emissions`` holds the concatenated log scores of several sequences, processed as one batch.
    Words are reordered time-major, longest sequence first, so each step uses one contiguous slice.
    """
    positions = concat_ranges(np.zeros(len(lengths), np.int64), lengths)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[positions] + np.repeat(rank, lengths)
    exp_emissions = np.empty(emissions.shape)
    exp_emissions[packed_indices] = np.exp(
        emissions - emissions.max(axis=1, keepdims=True)
    )
    exp_transitions = np.exp(transitions.astype(np.float64) - transitions.max())
    ones = np.ones((len(exp_transitions), 1))
    step_offsets = step_offsets.tolist()
    step_slices = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, start, stop in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        )
    ]

    forward = exp_emissions.copy()
    backward = np.ones(exp_emissions.shape)
    for prev, curr in step_slices:
        alpha = forward[prev].dot(exp_transitions) * exp_emissions[curr]
        forward[curr] = alpha / alpha.dot(ones)
    for prev, curr in reversed(step_slices):
        beta = (backward[curr] * exp_emissions[curr]).dot(exp_transitions.T)
        backward[prev] = beta / beta.dot(ones)

    non_initial = np.flatnonzero(positions)
    source_scores = forward[packed_indices[non_initial - 1]]
    target_scores = (backward * exp_emissions)[packed_indices[non_initial]]
    source_scores /= (source_scores.dot(exp_transitions) * target_scores).dot(ones)
    marginals = (forward * backward)[packed_indices]
    return (
        marginals / marginals.dot(ones),
        source_scores.T.dot(target_scores) * exp_transitions,
    )


def _extract_features(
    vocabulary: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of feature ids (rows of ``weights``) and each word's offset into it."""
    features = [
        extract_spelling_features(
            vocabulary, AFFIX_LENGTHS, NGRAM_LENGTHS, FEATURE_BITS
        )
    ]
    hashes = hash_strings(vocabulary)
    for feature_id, lexicon in enumerate(model.lexicons, 1 << FEATURE_BITS):
        lexicon_hits = np.flatnonzero(
            np.isin(hashes, lexicon, assume_unique=True)
        ).astype(np.int32)
        features.append(
            (lexicon_hits, np.full(len(lexicon_hits), feature_id, np.int32))
        )
    word_ids, feature_ids = map(np.concatenate, zip(*features))
    return feature_ids[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
        np.bincount(word_ids)
    )


def _compute_emissions(
    weights: np.ndarray, feature_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.stack(
        [segment_sums(column.take(feature_ids), offsets) for column in weights.T],
        axis=1,
    )


def _train(model: LanguageModel, words: Words, labels: np.ndarray) -> LanguageModel:
    """Maximize conditional likelihood, sampling a new batch of synthetic sequences per step."""
    feature_ids, offsets = _extract_features(words.vocabulary, model)
    n_features = np.diff(offsets)
    remaining = words.remaining
    n_languages = len(model.languages)
    rng = np.random.default_rng(0)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:-n_languages]
        transitions = params[-n_languages:]
        starts = rng.integers(len(labels), size=_CHAINS_PER_STEP * _SPANS_PER_CHAIN)
        span_lengths = rng.integers(np.minimum(remaining[starts], _MAX_SPAN_WORDS)) + 1
        batch_indices = concat_ranges(starts, span_lengths)
        lengths = span_lengths.reshape(_CHAINS_PER_STEP, -1).sum(axis=1)
        codes = words.codes[batch_indices]
        targets = labels[batch_indices]
        active_features = feature_ids[concat_ranges(offsets[codes], n_features[codes])]

        emissions = _compute_emissions(
            weights, active_features, lengths_to_offsets(n_features[codes])
        )
        emission_grad, transition_grad = forward_backward(
            emissions, transitions, lengths
        )
        emission_grad[np.arange(len(targets)), targets] -= 1
        same_sequence = np.diff(lengths_to_parent_indices(lengths)) == 0
        np.subtract.at(
            transition_grad,
            (targets[:-1][same_sequence], targets[1:][same_sequence]),
            1,
        )
        weight_grad = _WEIGHT_DECAY * weights
        for column, errors in zip(weight_grad.T, emission_grad.T):
            column += np.bincount(
                active_features, np.repeat(errors, n_features[codes]), len(weights)
            )
        return np.concatenate([weight_grad, transition_grad], dtype=np.float32)

    fitted_params = minimize(
        compute_gradient,
        np.concatenate([model.weights, model.transitions]),
        _STEPS,
        rate=0.1,
    )
    return replace(
        model,
        weights=fitted_params[:-n_languages],
        transitions=fitted_params[-n_languages:],
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words = Words.split(texts).folded(_NON_LETTER_PATTERN)
    offsets = words.offsets
    text_indices = words.owners
    lengths = np.diff(offsets)
    languages = pa.array([UNDETERMINED, *model.languages])
    marginals = np.zeros((len(text_indices), len(languages)))
    if model.languages and len(text_indices):
        emissions = _compute_emissions(
            model.weights, *_extract_features(words.vocabulary, model)
        )
        marginals[:, 1:], _ = forward_backward(
            emissions[words.codes], model.transitions, lengths
        )
    scores = segment_sums(marginals, offsets) / np.maximum(lengths, 1)[:, None]

    labels = marginals.argmax(axis=1)
    boundaries = np.flatnonzero(
        np.diff(text_indices * len(languages) + labels, prepend=-1, append=-1)
    )
    first, last = boundaries[:-1], boundaries[1:] - 1
    spans = to_structs(**words.spans(first, last), lang=languages.take(labels[first]))
    return to_structs(
        lang_pred=languages.take(scores.argmax(axis=1)),
        score=np.minimum(scores.max(axis=1), 1),
        spans=to_lists(spans, text_indices[first], len(texts)),
    )
