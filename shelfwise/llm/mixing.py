"""Mix sources to target weights using capped water-filling.

Each source is allocated a weighted share of a word budget, capped at ``max_epochs`` epochs. The
shortfall of a capped source is redistributed to the others in proportion to their weights, until no
target exceeds its cap. Each target is then met with some full epochs over the source and one
partial epoch, which samples whole documents.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import WORD_PATTERN, doc_id, text, row_as_struct
from shelfwise.llm.ordering import running_totals
from shelfwise.operators.skew import broadcast_if_small, lookup_join, add_row_numbers
from shelfwise.scratch import staged

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources, including null, get ``default``."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)).cast("array<string>"),
        F.lit([float(weight) for weight in weights.values()]).cast("array<double>"),
    )
    weight = F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def repeating_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        single_group = sources.withColumn("all", F.lit(0))
        numbered = add_row_numbers(
            single_group, ["all"], [F.asc_nulls_last("source")], sources.count()
        )
        pattern_index = ((F.col("position") - 1) % len(pattern)).cast("int")
        weight = F.lit([float(weight) for weight in pattern])[pattern_index]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


class Mixture:
    """A weighted mixture of ``documents`` with ``budget`` times their word count, subject to caps.

    ``sources`` lists each ``source`` with its ``source_size`` and ``target`` in words. Null is
    treated as a regular source. A source with no words or no positive weight gets a target of 0 and
    contributes nothing. In other sources, empty and null texts are sampled normally, with size 0.

    The partial epoch takes documents ordered by a hash of ``seed``, id and text, stopping as close
    to the target as possible. Each source is therefore within half a document of its target,
    regardless of the run or partitioning. Duplicate rows are sampled together, as if they were one
    longer document.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
    ) -> None:
        if budget < 0 or max_epochs < 0:
            raise ValueError(
                "Neither the budget nor the number of epochs may be negative."
            )
        self._documents = documents
        self._source = F.col("source").cast("string")
        self._draw = F.xxhash64(F.lit(seed), doc_id(), text()).alias("draw")
        word_count = (
            F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
        )
        self._sizes = staged(
            documents.select(doc_id(), self._source, self._draw, word_count)
        )

        sources = staged(
            self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        self.sources = water_fill(staged(weights(sources)), budget, max_epochs)
        epoch_plan = staged(_plan_epochs(self._sizes, self.sources))
        n_sources, max_name_bytes = epoch_plan.agg(
            F.count("*"), F.max(F.octet_length("source"))
        ).first()
        self._passes = broadcast_if_small(
            epoch_plan, n_sources, 64 + (max_name_bytes or 0)
        )

    def report(self) -> DataFrame:
        """Return each document's ``size``, source statistics, ``copies`` and words ``taken``."""
        return self._with_copies(self._sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return each row once for every time it is sampled, with its ``doc_id`` unchanged."""
        df = self._documents.select(
            self._source, self._draw, row_as_struct(self._documents)
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._with_copies(df).select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
        copies = (F.col("whole_passes") + extra_copy).cast("int")
        return lookup_join(df, self._passes, ["source"]).withColumn("copies", copies)


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count to each ``(source, source_size, weight)`` row.

    The water level is the number of words allocated per unit of weight. Each iteration caps the
    sources that would exceed their limit and redistributes the remaining budget, so the level never
    decreases.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, None
    while True:
        exceeds_cap = weight * level > cap
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(exceeds_cap),
            F.sum("source_size"),
            F.sum(F.when(exceeds_cap, cap).otherwise(0)),
            F.sum(F.when(~exceeds_cap, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, (budget * total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _plan_epochs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each source's ``whole_passes`` and its partial epoch's hash cutoff, ``last_draw``."""
    sizes_by_hash = doc_sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    sizes_by_hash = running_totals(sizes_by_hash, ["source", "draw"], "size")
    source_offsets = sizes_by_hash.groupBy("source").agg(
        F.min("size_before").alias("source_start")
    )
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    sources = lookup_join(sources, source_offsets, ["source"]).withColumn(
        "whole_passes", F.floor(epochs)
    )

    remainder = F.col("target") - F.col("whole_passes") * F.col("source_size")
    midpoint = F.col("size_before") - F.col("source_start") + F.col("size") / 2
    return (
        lookup_join(sizes_by_hash, sources, ["source"])
        .groupBy("source", "source_size", "target", "whole_passes")
        .agg(F.max(F.when(midpoint < remainder, F.col("draw"))).alias("last_draw"))
    )
