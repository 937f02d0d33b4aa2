"""Preference examples: a shared prompt plus chosen and rejected completions with loss masks.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. The markers use the first two ids
after the vocabulary. The encoder never emits them, so text cannot inject an end-of-turn token.
"""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.llm.byte_bpe import Codec
from shelfwise.operators.skew import broadcast_if_small, lookup_join, add_row_numbers
from shelfwise.scratch import staged

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
UNKNOWN_ROLE = "unknown"

PAGE_TURNS = 1024

_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "page": pa.int64(),
        "prompt_turns": pa.int32(),
        "prompt": pa.string(),
        "chosen": pa.string(),
        "rejected": pa.string(),
        "prompt_ids": pa.list_(pa.int32()),
        "chosen_ids": pa.list_(pa.int32()),
        "chosen_mask": pa.list_(pa.bool_()),
        "rejected_ids": pa.list_(pa.int32()),
        "rejected_mask": pa.list_(pa.bool_()),
        "is_trainable": pa.bool_(),
    }
)
_EXAMPLES_PER_BATCH = 256


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    get_codec: Callable[[], Codec],
    page_turns: int = PAGE_TURNS,
) -> DataFrame:
    """Pair two tables of ``(conv_id, turn, role, text)`` by ``conv_id``, and render each pair.

    The ``prompt`` is the longest common prefix of turns, compared by role and text. The remaining
    turns on each side are its completion. All three are returned as text and as token ids. A
    completion's loss mask is true for the text and end marker of its assistant turns. A pair
    ``is_trainable`` if both masks contain a true value, which excludes identical conversations and
    those present in only one table.

    A null text becomes empty, a null role becomes "unknown" and a null turn sorts before turn 0.
    Rows are deduplicated, and ties on turn number are broken by role and text. Rows with a null
    ``conv_id`` form one conversation.

    To avoid loading an oversized conversation into one task, each row covers one ``page`` of up to
    ``page_turns`` turns per side, counted by position rather than turn number. Typical pairs fit in
    page 0. Concatenating the pages of a longer pair column by column gives the full example, and
    every page carries the ``is_trainable`` flag of the whole pair.
    """
    turns = _select_turns(chosen, "chosen").union(_select_turns(rejected, "rejected"))
    turn_counts = (
        turns.groupBy("conv_id", "side").count().where(F.col("count") > page_turns)
    )
    turn_counts = staged(
        turn_counts.groupBy("conv_id").agg(F.max("count").alias("count"))
    )
    n_long, max_turns = turn_counts.agg(F.count("*"), F.max("count")).first()
    long_conv_ids = broadcast_if_small(turn_counts.select("conv_id"), n_long)

    pages = _build_single_page_pairs(
        lookup_join(turns, long_conv_ids, ["conv_id"], "left_anti")
    )
    if n_long:
        long_conv_turns = lookup_join(turns, long_conv_ids, ["conv_id"], "left_semi")
        pages = pages.unionByName(
            _build_multi_page_pairs(long_conv_turns, page_turns, n_long, max_turns)
        )

    def render_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _EXAMPLES_PER_BATCH):
                rows = batch.slice(start, _EXAMPLES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [_build_example(row, get_codec()) for row in rows], _EXAMPLE_SCHEMA
                )

    return pages.mapInArrow(render_examples, from_arrow_schema(_EXAMPLE_SCHEMA))


def _select_turns(conversations: DataFrame, side: str) -> DataFrame:
    turn = F.col("turn").cast("long")
    message = F.struct(
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return conversations.select(
        F.col("conv_id").cast("long"),
        F.lit(side).alias("side"),
        F.struct(turn.alias("turn"), message.alias("said")).alias("entry"),
    )


def _group_into_pages(turns: DataFrame) -> DataFrame:
    def collect_turns(side: str) -> Column:
        entries = F.collect_set(F.when(F.col("side") == side, F.col("entry")))
        return F.sort_array(entries)["said"].alias(side)

    return turns.groupBy("conv_id", "page").agg(
        collect_turns("chosen"), collect_turns("rejected")
    )


def _build_single_page_pairs(turns: DataFrame) -> DataFrame:
    pages = _group_into_pages(turns.withColumn("page", F.lit(0).cast("long")))
    is_trainable = F.least(
        _last_assistant_position("chosen"), _last_assistant_position("rejected")
    ) > F.col("prompt_turns")
    return pages.withColumn("prompt_turns", _common_prefix_length()).withColumn(
        "is_trainable", is_trainable
    )


def _build_multi_page_pairs(
    turns: DataFrame, page_turns: int, n_pairs: int, max_turns: int
) -> DataFrame:
    """Paginate each side by turn position, computing prompt and ``is_trainable`` over all pages."""
    # Wrap the join key in a struct so that rows with a null ``conv_id`` still match.
    turns = turns.distinct().withColumn("owner", F.struct("conv_id", "side"))
    numbered = add_row_numbers(turns, ["owner"], ["entry"], max_turns)
    pages = staged(
        _group_into_pages(
            numbered.withColumn("page", F.expr(f"(position - 1) div {page_turns}"))
        )
    )

    offset = F.col("page") * page_turns
    assistant_positions = [
        _last_assistant_position(side) for side in ("chosen", "rejected")
    ]
    pairs = pages.groupBy("conv_id").agg(
        F.min(
            F.when(
                F.col("chosen") != F.col("rejected"), offset + _common_prefix_length()
            )
        ).alias("fork"),
        F.least(
            *(
                F.max(F.when(pos > 0, offset + pos).otherwise(0))
                for pos in assistant_positions
            )
        ).alias("answer"),
    )
    # The divergence point (``fork``) is null for identical sides, and ``least`` ignores nulls.
    prompt_turns = F.greatest(
        F.least(F.col("fork") - offset, F.size("chosen")), F.lit(0)
    )
    is_trainable = F.coalesce(F.col("answer") > F.col("fork"), F.lit(False))
    return lookup_join(pages, broadcast_if_small(pairs, n_pairs), ["conv_id"]).select(
        *pages.columns,
        prompt_turns.alias("prompt_turns"),
        is_trainable.alias("is_trainable"),
    )


def _common_prefix_length() -> Column:
    """Count the leading turns that are identical on both sides of a page."""
    matches = F.zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def _last_assistant_position(side: str) -> Column:
    """Return the 1-based position of a side's last assistant turn in the page, or 0 if none."""
    positions = F.transform(
        side, lambda message, i: F.when(message["role"] == TRAINED_ROLE, i + 1)
    )
    return F.coalesce(F.array_max(positions), F.lit(0))


def _build_example(page: dict, codec: Codec) -> dict:
    prompt_turns = page["prompt_turns"]
    completions = {side: page[side][prompt_turns:] for side in ("chosen", "rejected")}
    example, encode = dict(page), cache(codec.encode)
    for name, turns in {"prompt": page["chosen"][:prompt_turns], **completions}.items():
        example[name] = "".join(
            f"{TURN_START}{t['role']}\n{t['text']}{TURN_END}\n" for t in turns
        )
        example[f"{name}_ids"], example[f"{name}_mask"] = _encode_turns(
            turns, encode, codec.size
        )
    return example


def _encode_turns(
    turns: list[dict], encode: Callable[[str], np.ndarray], start_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and loss mask for ``turns``.

    Headers and texts are encoded separately so that no token crosses a mask boundary.
    """
    segments, mask = [np.empty(0, np.int32)], [False]
    for turn in turns:
        segments += [[start_id], encode(f"{turn['role']}\n")]
        segments += [encode(turn["text"]), [start_id + 1], encode("\n")]
        is_assistant = turn["role"] == TRAINED_ROLE
        mask += [False, False, is_assistant, is_assistant, False]
    return np.concatenate(segments, dtype=np.int32), np.repeat(
        mask, [len(s) for s in segments]
    )
