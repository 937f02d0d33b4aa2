"""Shared helpers for reading document columns and applying keep/drop decisions to rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import top_level_column
from shelfwise.operators.skew import broadcast_if_small, lookup_join
from shelfwise.scratch import staged

# ASCII whitespace, and the words it delimits.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(text()).alias("text_hash")


def row_as_struct(documents: DataFrame) -> Column:
    """Pack all columns into a struct so their names cannot collide with intermediate columns."""
    return F.struct(*map(top_level_column, documents.columns)).alias("row")


def filter_by_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``documents`` by ``decisions``, which has one ``(doc_id, text_hash, kept)`` per row.

    Only dropped or duplicated keys are joined, so texts are shuffled at most once, and not at all
    if those keys are few enough to broadcast. Among rows with the same id and text, only the one
    that sorts first as JSON can be kept.
    """
    join_keys = "doc_id", "text_hash"
    by_key = decisions.groupBy(*join_keys).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    flagged_keys = staged(by_key.filter("NOT kept OR n > 1"))
    n_flagged, n_duplicated = flagged_keys.agg(F.count("*"), F.count_if("kept")).first()

    rows = documents.select(doc_id(), text_hash(), row_as_struct(documents))
    kept_rows = lookup_join(
        rows, broadcast_if_small(flagged_keys, n_flagged, 64), join_keys, "left_anti"
    )
    if n_duplicated:
        duplicate_keys = broadcast_if_small(
            flagged_keys.filter("kept"), n_duplicated, 64
        )
        duplicate_groups = lookup_join(
            rows, duplicate_keys, join_keys, "left_semi"
        ).groupBy(*join_keys)
        kept_rows = kept_rows.union(
            duplicate_groups.agg(F.min_by("row", F.to_json("row")))
        )
    return kept_rows.select("row.*")
