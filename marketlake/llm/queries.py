"""``(spark, data_dir)`` entry points that run each corpus operator on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, lit

from marketlake.llm.decontamination import contamination_report
from marketlake.llm.jaccard_join import jaccard_join
from marketlake.llm.language import fit_language_model, identify_languages
from marketlake.llm.line_dedup import dedupe_lines
from marketlake.llm.packing import pack_sequences, piece_manifest
from marketlake.llm.quality import evaluate_quality
from marketlake.llm.sharding import assign_shards
from marketlake.llm.tables import read_table
from marketlake.llm.token_counts import count_tokens
from marketlake.llm.tokenizing import load_tokenizer
from marketlake.llm.toxicity import fit_toxicity_model, score_toxicity
from marketlake.llm.training import in_fold

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

# The fold held out from each classifier's training, and the number of folds.
TOXICITY_HOLDOUT = 0, 5
LANGUAGE_HOLDOUT = 2, 4


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark text, and how much."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and list offending sentences. A fifth of the labels is ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*TOXICITY_HOLDOUT)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "offending"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return piece_manifest(pack_sequences(docs, load_tokenizer(PACKING_TOKENIZER))).drop(
        "token_ids"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in one of 16 shards, with its text's size and checksum.

    ``law`` names the metric the shards are balanced on. Byte-balanced shards are recomputed when
    the shard count grows, so ``grown_shard`` is null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), n_shards=16).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and spans. A quarter of the corpus is ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedupe_lines(docs)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1024 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, load_tokenizer(COUNTING_TOKENIZER), limit=1024)
