"""Format conversations as training windows with a token budget and a loss mask.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Every ``<|`` in the text is
escaped with a backslash between its two characters (one more if there are some already), so text
cannot inject a turn marker or any other special token. Roles are percent-encoded.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    least,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from marketlake.llm.tables import broadcast_if_small
from marketlake.llm.token_counts import token_count
from marketlake.operators import ordered
from marketlake.operators.joins import join_lookup
from marketlake.session import repartition_by_keys
from marketlake.sources.files import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"
MARKER_TOKENS = 3

WINDOW_SCHEMA = """
    conv_id long, first_turn long, n_repeated int, n_tokens long, over_budget boolean, text string,
    loss_spans array<struct<start: long, end: long>>"""
DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long"""

_TURN_PATTERN = re.compile(f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"<\\(\\*\|)")
_TURN_SORT_COLUMNS = ["lacks_turn", "turn", "role", "text"]
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's token count and on the history it repeats from earlier windows.

    Windows never cross a multiple of ``segment_turns``, so the segments of a very long
    conversation can be formatted by different tasks.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 512

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("history_turns must be from 0 to below segment_turns")


def format_chats(
    turns: DataFrame, tokenizer: Tokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role``, ``text`` rows as windows with :data:`WINDOW_SCHEMA`.

    Each turn is new in exactly one window; ``first_turn`` is the position of a window's first new
    turn. Later windows start with ``n_repeated`` context turns: the system turn, if the
    conversation starts with one, and recent history. ``loss_spans`` covers only new assistant
    text, as end-exclusive code point offsets. A turn's token count is that of its role and text
    plus :data:`MARKER_TOKENS`. Turns are never truncated; if one doesn't fit, its window is
    flagged ``over_budget``.

    Turns are ordered by ``turn``, nulls last, with ties broken by the escaped role and text.
    Duplicate rows are separate turns. A null role or text is treated as empty, and rows with a
    null ``conv_id`` are dropped. Other columns are ignored.
    """
    escaped_turns = turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        col("turn").isNull().alias("lacks_turn"),
        "turn",
        url_encode(coalesce("role", lit(""))).alias("role"),
        regexp_replace(coalesce("text", lit("")), r"<(\\*\|)", r"<\\$1").alias("text"),
    )
    n_tokens = token_count(
        turns.sparkSession, tokenizer, concat_ws("\n", "role", "text")
    )
    turn = struct(
        "position", *_TURN_SORT_COLUMNS, (n_tokens + MARKER_TOKENS).alias("tokens")
    )
    segments = (
        repartition_by_keys(
            _assign_segments(escaped_turns, budget), "conv_id", "segment"
        )
        .select("conv_id", "segment", turn.alias("turn"))
        .groupBy("conv_id", "segment")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )

    def iter_windows(rows: Iterable[dict]) -> Iterator[dict]:
        return (
            window for row in rows for window in _build_windows(**row, budget=budget)
        )

    return _map_partitions(segments, iter_windows, WINDOW_SCHEMA)


def digest_chats(windows: DataFrame) -> DataFrame:
    """Summarize the windows as one :data:`DIGEST_SCHEMA` row per conversation to audit an export.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is
    sequential, so each conversation's windows are streamed in order, one at a time.
    """

    def iter_digests(rows: Iterable[dict]) -> Iterator[dict]:
        return (
            _digest_conversation(conv_id, group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_partitions(sorted_windows, iter_digests, DIGEST_SCHEMA)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into the original role and text of each turn."""
    return [
        (unquote_plus(role), _unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def compute_window_spans(
    token_counts: Sequence[int],
    roles: Sequence[str],
    first_new: int,
    budget: WindowBudget,
) -> Iterator[tuple[list[int], range]]:
    """Yield each window's repeated and new turn indices, by binary search on token prefix sums.

    History is trimmed to make room for the first new turn. If more turns follow, a window ends
    after its last assistant turn, to keep each prompt with its response.
    """
    prefix_sums = list(accumulate(token_counts, initial=0))
    while first_new < len(token_counts):
        n_system_turns = int(first_new > 0 and roles[0] == SYSTEM)
        available_tokens = budget.max_tokens - prefix_sums[n_system_turns]
        history_budget = min(
            budget.history_tokens, available_tokens - token_counts[first_new]
        )
        min_start = max(n_system_turns, first_new - budget.history_turns)
        start = bisect_left(
            prefix_sums, prefix_sums[first_new] - history_budget, min_start, first_new
        )
        stop = max(
            bisect_right(prefix_sums, prefix_sums[start] + available_tokens) - 1,
            first_new + 1,
        )
        assistant_turns = [
            turn for turn in range(first_new, stop) if roles[turn] == ASSISTANT
        ]
        if assistant_turns and stop < len(token_counts):
            stop = assistant_turns[-1] + 1
        yield [*range(n_system_turns), *range(start, first_new)], range(first_new, stop)
        first_new = stop


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add a ``segment`` column, replicating turns into later segments that may need the context.

    Only multi-segment conversations need each turn's ``position``, which is computed as a running
    count over range blocks. All other conversations get a single segment, numbered 0.
    """
    segment_size = budget.segment_turns
    turn_counts = turns.groupBy("conv_id").agg(count("*").alias("n_turns"))
    long_convs = materialize(turn_counts.where(col("n_turns") > segment_size))
    n_long_convs = long_convs.count()
    single_segment = turns.withColumns(
        {"position": lit(0).cast("long"), "segment": lit(0).cast("long")}
    )
    if not n_long_convs:
        return single_segment
    long_convs = broadcast_if_small(long_convs, n_long_convs)
    blocks = ordered.with_range_blocks(
        join_lookup(turns, long_convs, ["conv_id"]), ["conv_id", *_TURN_SORT_COLUMNS]
    )
    numbered_turns = ordered.with_running_aggregates(
        blocks, ["conv_id"], _TURN_SORT_COLUMNS, F.sum, position=lit(1).cast("long")
    )
    position = col("position")
    base_segment = floor(position / segment_size)
    last_segment = floor((col("n_turns") - 1) / segment_size)
    last_context_segment = when(
        (position == 0) & (col("role") == SYSTEM), last_segment
    ).otherwise(
        least(floor((position + budget.history_turns) / segment_size), last_segment)
    )
    multi_segment = (
        numbered_turns.withColumn("position", position - 1)
        .withColumn("segment", explode(sequence(base_segment, last_context_segment)))
        .drop("n_turns", ordered.BLOCK)
    )
    return single_segment.join(long_convs, "conv_id", "left_anti").unionByName(
        multi_segment
    )


def _build_windows(
    conv_id: int, segment: int, turns: list[dict], budget: WindowBudget
) -> Iterator[dict]:
    segment_start = segment * budget.segment_turns
    n_context_turns = sum(turn["position"] < segment_start for turn in turns)
    token_counts = [turn["tokens"] for turn in turns]
    roles = [turn["role"] for turn in turns]
    for repeated_indices, new_indices in compute_window_spans(
        token_counts, roles, n_context_turns, budget
    ):
        text, loss_spans = "", []
        for index in [*repeated_indices, *new_indices]:
            content = turns[index]["text"]
            text += f"{START}{roles[index]}\n"
            if index in new_indices and roles[index] == ASSISTANT:
                loss_spans.append((len(text), len(text) + len(content)))
            text += content + END
        n_tokens = sum(
            token_counts[index] for index in [*repeated_indices, *new_indices]
        )
        yield {
            "conv_id": conv_id,
            "first_turn": segment_start + new_indices.start - n_context_turns,
            "n_repeated": len(repeated_indices),
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.max_tokens,
            "text": text,
            "loss_spans": loss_spans,
        }


def _digest_conversation(conv_id: int, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in parse_window(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = _unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"<\1", text)


def _map_partitions(df: DataFrame, transform, schema_ddl: str) -> DataFrame:
    """Stream each partition's rows, as dictionaries, through the ``transform`` generator."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = transform(
            row
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(apply, schema)
