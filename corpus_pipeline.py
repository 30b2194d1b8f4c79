"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves the columns of ``docs``,
including any extra ones. All stages accept empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from marketlake.llm.decontamination import drop_contaminated
from marketlake.llm.jaccard_join import drop_near_duplicates
from marketlake.llm.line_dedup import dedupe_lines
from marketlake.llm.packing import pack_sequences, piece_manifest
from marketlake.llm.queries import PACKING_TOKENIZER, TOXICITY_HOLDOUT
from marketlake.llm.tables import read_table
from marketlake.llm.tokenizing import load_tokenizer
from marketlake.llm.toxicity import drop_toxic, fit_toxicity_model
from marketlake.llm.training import in_fold
from marketlake.session import build_session
from marketlake.sources.files import Scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Rows are classified on their text only. Null and empty texts are kept. If there are no training
    labels, all rows are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return drop_toxic(docs, fit_toxicity_model(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, update ``n_chars`` on modified rows, and drop documents left blank.

    Texts that were already null or blank are kept. Rows with the same ID and text get the same
    result.
    """
    deduped = dedupe_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    has_removed_lines = col("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(has_removed_lines, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    filtered = deduped.filter(~has_removed_lines | col("text").rlike(r"\S"))
    return filtered.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Identical rows count as duplicates. Texts that are null or contain no words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text overlaps a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences and return the piece manifest.

    Null text is treated as empty.
    """
    return piece_manifest(pack_sequences(docs, load_tokenizer(PACKING_TOKENIZER)))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each result is written to shared storage as Parquet and read back, so losing an executor only
    reruns a few tasks of one stage. A stage's input is removed as soon as its output is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name).remove_at_exit()
        docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data folder and write the packed pieces."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the pieces"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
