"""Toxicity classification by multiple-instance learning, with a noisy-OR over sentences.

Labels are at the document level, and each document is a bag of sentences. The model scores
sentences from their words and affixes, and a document is toxic if any of its sentences is. Fitting
to the document labels learns sentence scores, which then identify the offending sentences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, explode, log, when

from marketlake.llm.batches import CHUNK_BYTES, make_text_udf
from marketlake.llm.ragged import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sums,
    to_lists,
    to_structs,
)
from marketlake.llm.tables import scratch_storage
from marketlake.llm.training import SampleLimit, sample_labelled_docs, minimize
from marketlake.llm.words import Words, extract_spelling_features

FEATURE_BITS = 21
AFFIX_LENGTHS = (3, 4, 5, 6, 7)
SAMPLE_LIMIT = SampleLimit(documents=10_000, text_bytes=24 << 20)

_RESULT_SCHEMA = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"
_FEATURE_BAG_SCHEMA = (
    "struct<n_sentences: int, sentences: array<int>, columns: array<int>>"
)
_FIT_CHUNK_BYTES = 1 << 18
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
_MIN_G_STATISTIC = 12.0
_SPARSITY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a sentence's log-odds are ``bias`` plus the ``weights`` of its features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SAMPLE_LIMIT
) -> ToxicityModel:
    """Fit a sentence-level model from ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Training uses a sample of whole texts capped by ``sample_limit``. Null ids, labels and texts are
    skipped, and an id with conflicting labels is treated as toxic. Unless both classes are present,
    the model scores everything as non-toxic.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    with scratch_storage(docs.sparkSession, "toxicity") as scratch:
        n_partitions = sample_limit.text_bytes // CHUNK_BYTES + 1
        sample = scratch.store(
            sample_labelled_docs(docs, labels, sample_limit).repartition(n_partitions)
        )
        toxic_rate = sample.agg(avg(col("label").cast("int"))).first()[0]
        if toxic_rate in (None, 0, 1):
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        features = _select_features(sample, toxic_rate)
        bag_udf = make_text_udf(
            lambda texts: _build_feature_bags(texts, features),
            _FEATURE_BAG_SCHEMA,
            _FIT_CHUNK_BYTES,
        )
        bags = sample.withColumn("bag", bag_udf("text")).select(
            "place", "label", "population", "bag.*"
        )
        return _fit_noisy_or(bags.toArrow().sort_by("place"), features)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``offending`` for each row.

    ``predicted`` is 1 when the score is at least ``threshold``. ``offending`` lists a toxic
    document's highest-scoring sentence and any that score at least half as much, each with its
    ``start``, exclusive ``end`` (in code points) and ``score``. Texts are not truncated; a text
    that is null or has no words scores 0. Ids are passed through, so they may be null or
    duplicated. Other columns are ignored.
    """
    scored = docs.select(
        "doc_id", _build_toxicity_expr(model, threshold).alias("found")
    )
    predicted = (col("found.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "found.score", predicted, "found.offending")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    return docs.filter(_build_toxicity_expr(model, threshold)["score"] < threshold)


def _build_toxicity_expr(model: ToxicityModel, threshold: float) -> Column:
    return make_text_udf(
        lambda texts: _score_texts(texts, model, threshold), _RESULT_SCHEMA
    )("text")


def _score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    words, sentence_offsets = _split_sentences(texts)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[model.features] = model.weights
    word_ids, feature_ids = _extract_word_features(words)
    word_weights = np.bincount(word_ids, weights[feature_ids], len(words.vocabulary))
    hazards = np.logaddexp(
        0, model.bias + segment_sums(word_weights[words.codes], sentence_offsets)
    )
    doc_idx = words.owners[sentence_offsets[:-1]]
    scores = -np.expm1(-np.bincount(doc_idx, hazards, len(texts)))

    sentence_scores = -np.expm1(-hazards)
    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, doc_idx, sentence_scores)
    flagged = np.flatnonzero(
        (scores[doc_idx] >= threshold) & (2 * sentence_scores >= max_scores[doc_idx])
    )
    spans = words.spans(sentence_offsets[flagged], sentence_offsets[flagged + 1] - 1)
    offending = to_structs(**spans, score=sentence_scores[flagged])
    return to_structs(
        score=abs(scores), offending=to_lists(offending, doc_idx[flagged], len(texts))
    )


def _split_sentences(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the normalized words and the word offsets of the sentence boundaries.

    A sentence ends at the end of a line, or with a word whose last character is one of ``.!?``.
    """
    raw = Words.split(texts)
    words = raw.folded()
    sentence_ends = raw.ends[np.isin(raw.data[raw.ends - 1], _SENTENCE_ENDS)]
    boundaries = np.concatenate(
        [sentence_ends, np.flatnonzero(raw.data == ord("\n")), raw.text_starts]
    )
    return words, np.unique(np.searchsorted(words.starts, boundaries))


def _extract_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return extract_spelling_features(words.vocabulary, AFFIX_LENGTHS, (), FEATURE_BITS)


def _expand_word_features(
    words: Words, word_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand vocabulary features to every word occurrence, as ``(position, feature)`` arrays."""
    lengths = np.bincount(word_ids, minlength=len(words.vocabulary))
    counts = lengths[words.codes]
    positions = np.repeat(np.arange(len(counts)), counts)
    return (
        positions,
        feature_ids[concat_ranges(lengths_to_offsets(lengths)[words.codes], counts)],
    )


def _select_features(sample: DataFrame, toxic_rate: float) -> np.ndarray:
    """Select features that are significantly overrepresented in toxic documents, using a G-test.

    Without this filter, the noisy-OR overfits each mislabelled document to one of its rare words.
    """

    def build_g_term(observed: Column, prior: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (prior * count("*")))
        ).otherwise(0)

    features_udf = make_text_udf(
        _extract_distinct_features, "array<int>", _FIT_CHUNK_BYTES
    )
    n_toxic = count_if("label")
    n_clean = count_if(~col("label"))
    g_statistic = 2 * (
        build_g_term(n_toxic, toxic_rate) + build_g_term(n_clean, 1 - toxic_rate)
    )
    is_predictive = (n_toxic > toxic_rate * count("*")) & (
        g_statistic >= _MIN_G_STATISTIC
    )
    by_feature = sample.select(
        "label", explode(features_udf("text")).alias("feature")
    ).groupBy("feature")
    selected_df = by_feature.agg(is_predictive.alias("tells")).filter("tells")
    return np.sort(selected_df.toArrow()["feature"].to_numpy())


def _extract_distinct_features(texts: pa.Array) -> pa.Array:
    words = Words.split(texts).folded()
    positions, features = _expand_word_features(words, *_extract_word_features(words))
    pairs = np.sort(words.owners[positions] << FEATURE_BITS | features)
    doc_idx, features = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], 1 << FEATURE_BITS
    )
    return to_lists(features, doc_idx, len(texts))


def _build_feature_bags(texts: pa.Array, features: np.ndarray) -> pa.Array:
    """Encode each text as a sparse matrix: one row per sentence, one column per selected feature."""
    words, offsets = _split_sentences(texts)
    word_ids, feature_ids = _extract_word_features(words)
    is_selected = np.isin(feature_ids, features)
    positions, columns = _expand_word_features(
        words,
        word_ids[is_selected],
        np.searchsorted(features, feature_ids[is_selected]),
    )
    doc_idx = words.owners[positions]
    doc_offsets = np.searchsorted(offsets, words.offsets)
    sentence_idx = (
        np.searchsorted(offsets, positions, "right") - 1 - doc_offsets[doc_idx]
    )
    return to_structs(
        n_sentences=np.diff(doc_offsets),
        sentences=to_lists(sentence_idx, doc_idx, len(texts)),
        columns=to_lists(columns, doc_idx, len(texts)),
    )


def _fit_noisy_or(bags: pa.Table, features: np.ndarray) -> ToxicityModel:
    """Maximize the likelihood of the labels, with L1-regularized, non-negative weights.

    Label noise is modelled with two learned rates: ``fp_rate`` for clean documents labelled toxic,
    and ``fn_rate`` for toxic documents labelled clean. Neither is used at inference time.
    """
    is_toxic = bags["label"].to_numpy()
    n_sentences = bags["n_sentences"].to_numpy()
    class_counts = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    sample_weights = bags["population"].to_numpy() / class_counts
    sample_weights /= sample_weights.mean()
    doc_idx = lengths_to_parent_indices(n_sentences)
    entries = bags["sentences"].combine_chunks()
    sentence_idx = (
        np.repeat(lengths_to_offsets(n_sentences)[:-1], entries.value_lengths())
        + entries.flatten()
    )
    columns = bags["columns"].combine_chunks().flatten().to_numpy()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        bias, weights = params[2], params[3:]
        fp_rate, fn_rate = 0.25 / (1 + np.exp(-params[:2]))
        logits = bias + np.bincount(sentence_idx, weights[columns], len(doc_idx))
        hazards = np.logaddexp(0, logits)
        p_clean = np.exp(-np.bincount(doc_idx, hazards, len(is_toxic)))
        p_toxic_label = fp_rate * p_clean + (1 - fn_rate) * (1 - p_clean)
        grad_prob = sample_weights * np.where(
            is_toxic, -1 / p_toxic_label, 1 / (1 - p_toxic_label)
        )
        grad_logits = (grad_prob * (1 - fn_rate - fp_rate) * p_clean)[
            doc_idx
        ] * -np.expm1(-hazards)
        grad_fp = (grad_prob * p_clean).sum() * fp_rate * (1 - 4 * fp_rate)
        grad_fn = (grad_prob * (p_clean - 1)).sum() * fn_rate * (1 - 4 * fn_rate)
        grad_weights = np.bincount(columns, grad_logits[sentence_idx], len(weights))
        return np.concatenate(
            [[grad_fp, grad_fn, grad_logits.sum()], grad_weights + _SPARSITY]
        )

    initial_params = np.concatenate([[-3, -3, -7], np.ones(len(features))])
    lower_bounds = np.concatenate([[-8, -8, -14], np.zeros(len(features))])
    fitted = minimize(
        compute_gradient, initial_params, steps=200, rate=0.15, lowest=lower_bounds
    )
    is_nonzero = fitted[3:] > 0
    return ToxicityModel(features[is_nonzero], fitted[3:][is_nonzero], float(fitted[2]))
