"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece is in size class ``k`` if ``k`` pieces of its length fit into a sequence but ``k + 1``
don't, and a sequence of class ``k`` holds exactly ``k`` pieces. A piece's class depends only on
its own length, so each partition is packed independently, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline,
    lit,
    spark_partition_id,
    substring,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from marketlake.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    configure_arrow_batch_size,
)
from marketlake.llm.ragged import lengths_to_offsets, iter_chunk_slices
from marketlake.llm.tokenizing import Snippets, can_split_at_words

ID_BYTES = 4
MIXED_CLASS = 0

SEQUENCE_SCHEMA = """
    sequence_id long, size_class int, n_tokens long, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""

# Splitting more text at once deduplicates more snippet lookups, but uses more memory.
_CUT_BYTES = 4 << 20
_SNIPPETS_PER_CALL = 256
_TOKENS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    A piece that would leave more than the fraction ``max_waste`` of its slot unused is split to
    fit the next size class exactly; 1 disables this. Pieces in classes above ``n_classes``, and
    those in bins still open at the end of a partition, are concatenated into mixed sequences.
    """

    capacity: int = 4096
    end_id: int = 2
    n_classes: int = 32
    max_waste: float = 0.05

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 0 <= self.max_waste <= 1:
            raise ValueError("capacity must be positive, and max_waste from 0 to 1")


class Piece(NamedTuple):
    """A contiguous span of a document's tokens, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    token_ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in the piece."""
        return len(self.token_ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        """Return the slice of this piece covering tokens ``[start, stop)``."""
        token_ids = self.token_ids[start * ID_BYTES : stop * ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, token_ids)


def pack_sequences(
    docs_df: DataFrame, tokenizer: Tokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and pack them into :data:`SEQUENCE_SCHEMA` rows.

    ``token_ids`` holds a sequence's ids as little-endian unsigned 32-bit integers, unpadded, and
    ``pieces`` maps them to their source documents. Every token belongs to exactly one piece.
    ``size_class`` is the number of pieces, or 0 for a mixed sequence. Sequence ids are unique but
    not consecutive. Each partition is sorted first, so task retries produce the same sequences.

    Null or empty text is encoded as just ``end_id``, and long text spans as many sequences as
    needed. Every row is packed, even if its ``doc_id`` is null or duplicated. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    split_at_words = can_split_at_words(tokenizer)
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, Piece]]:
        eos_bytes = config.end_id.to_bytes(ID_BYTES, "little")
        for batch in batches:
            for chunk in iter_chunk_slices(
                pc.binary_length(batch["text"]).to_numpy(), _CUT_BYTES
            ):
                part_ids, doc_ids, texts = batch[chunk].columns
                encoded = _encode(
                    Snippets.cut(texts, split_at_words), *broadcast_state.value
                )
                for part_id, doc_id, ids in zip(
                    part_ids.to_pylist(), doc_ids.to_pylist(), encoded
                ):
                    yield part_id, Piece(
                        doc_id, 0, len(ids) // ID_BYTES + 1, ids + eos_bytes
                    )
                pa.default_memory_pool().release_unused()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_id, group in groupby(tokenize_documents(batches), itemgetter(0)):
            bins = pack_harmonic_bins(map(itemgetter(1), group), config)
            rows = (
                _build_sequence(i, *packed)
                for i, packed in enumerate(bins, part_id << 32)
            )
            while batch_rows := list(
                islice(rows, _TOKENS_PER_BATCH // config.capacity + 1)
            ):
                yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    text_col = coalesce("text", lit("")).alias("text")
    return (
        docs_df.select(col("doc_id").cast("long"), text_col)
        .sortWithinPartitions("doc_id", "text")
        .select(spark_partition_id().alias("lane"), "doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )


def piece_manifest(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece with its source span, sequence position, token ids and CRC-32."""

    def with_token_ids(piece: Column) -> Column:
        ids = substring(
            "token_ids", piece["offset"] * ID_BYTES + 1, piece["length"] * ID_BYTES
        )
        return piece.withField("token_ids", ids)

    pieces_df = sequences_df.select(
        "sequence_id", inline(transform("pieces", with_token_ids))
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def pack_harmonic_bins(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield ``(size_class, pieces)`` for each closed bin. At most one bin per class is open."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    mixed_bin = _MixedBin(config.capacity)
    for document in documents:
        for piece in _split_by_size_class(document, config):
            size_class = config.capacity // piece.length
            if size_class > config.n_classes:
                yield from mixed_bin.add(piece)
                continue
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
    for size_class in sorted(open_bins):
        for piece in open_bins[size_class]:
            yield from mixed_bin.add(piece)
    if mixed_bin.pieces:
        yield MIXED_CLASS, mixed_bin.pieces


def _split_by_size_class(document: Piece, config: PackingConfig) -> Iterator[Piece]:
    start = 0
    while start < document.length:
        length = min(document.length - start, config.capacity)
        size_class = config.capacity // length
        slot_size = config.capacity // size_class
        if (
            size_class <= config.n_classes
            and slot_size - length > config.max_waste * slot_size
        ):
            length = config.capacity // (size_class + 1)
        yield document.part(start, start + length)
        start += length


class _MixedBin:
    """A bin that accepts pieces of any size class, splitting any piece that overflows it."""

    def __init__(self, capacity: int):
        self.capacity = self.room = capacity
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> Iterator[tuple[int, list[Piece]]]:
        if piece.length >= self.room:
            yield MIXED_CLASS, [*self.pieces, piece.part(0, self.room)]
            piece = piece.part(self.room, piece.length)
            self.pieces, self.room = [], self.capacity
        if piece.length:
            self.pieces.append(piece)
            self.room -= piece.length


def _build_sequence(sequence_id: int, size_class: int, pieces: list[Piece]) -> dict:
    offsets = list(accumulate((piece.length for piece in pieces), initial=0))
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": offsets[-1],
        "token_ids": b"".join(piece.token_ids for piece in pieces),
        "pieces": [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ],
    }


def _encode(
    snippets: Snippets, tokenizer: Tokenizer, worker_cache: dict
) -> Iterator[bytes]:
    """Return an iterator over each text's token ids, serialized as bytes."""

    def encode_batch(batch: list[str]) -> pa.Array:
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        )
        ids = np.array(encoding.ids, "<u4")
        return from_byte_buffer(
            ids, lengths_to_offsets(lengths) * ID_BYTES, pa.binary()
        )

    def encode_uncached(uncached: list[str]) -> pa.Array:
        starts = range(0, len(uncached), _SNIPPETS_PER_CALL)
        chunks = [
            encode_batch(uncached[start : start + _SNIPPETS_PER_CALL])
            for start in starts
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    data, offsets = to_byte_buffer(snippets.look_up(worker_cache, encode_uncached))
    return (
        data[start:stop].tobytes()
        for start, stop in pairwise(offsets[snippets.offsets])
    )
