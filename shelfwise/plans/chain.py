"""Restartable end-to-end pipeline from JSON Lines sources to stored top-k recommendations.

A completed stage records a fingerprint for each category it wrote: a hash of its parameters and
its inputs' fingerprints, going back to the source file listing. A stage runs only for categories
whose fingerprint is missing or stale. A restart therefore resumes where the last run stopped, and
a change to source files or parameters recomputes only the outputs that depend on it.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.sampling import SAMPLE_FRACTION, SEED
from shelfwise.operators.ranking import LIST_LENGTH
from shelfwise.parallel import run_in_parallel
from shelfwise.plans import landing, stages
from shelfwise.schemas import META, REVIEW
from shelfwise.search.methods import SearchMethod
from shelfwise.search.neighbors import EXACT_SEARCH, MAX_DISTANCE
from shelfwise.sources import files
from shelfwise.sources.lake import (
    CLEAN_ITEMS,
    CLEAN_REVIEWS,
    ITEM_VECTORS,
    LANDED,
    RECOMMENDATIONS,
    USER_PROFILES,
    Dataset,
    Lake,
)

logger = logging.getLogger(__name__)

Fingerprints = dict[str, str]


def recommend_from_source(
    spark: SparkSession,
    source: str,
    target: str,
    categories: Sequence[str] | None = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    k: int = LIST_LENGTH,
    max_distance: float = MAX_DISTANCE,
    method: SearchMethod = EXACT_SEARCH,
) -> DataFrame:
    """Refresh recommendations for the given categories, defaulting to all source categories."""
    if categories is None:
        categories = landing.list_source_categories(spark, source)
    pipeline = _IncrementalPipeline(
        Lake(spark, target), source, list(dict.fromkeys(categories))
    )

    def run_review_branch() -> Fingerprints:
        return pipeline.run(
            stages.clean_reviews, CLEAN_REVIEWS, [pipeline.land(REVIEW)]
        )

    def run_item_branch() -> Fingerprints:
        items = pipeline.run(
            stages.clean_items, CLEAN_ITEMS, [pipeline.land(META)], json_lists=True
        )
        return pipeline.run(stages.item_vectors, ITEM_VECTORS, [items])

    reviews, vectors = run_in_parallel(
        spark, lambda branch: branch(), [run_review_branch, run_item_branch]
    )
    sampling_params = {"fraction": fraction, "seed": seed}
    users = pipeline.run(
        stages.user_profiles, USER_PROFILES, [reviews, vectors], **sampling_params
    )
    search_params = {"k": k, "max_distance": max_distance, "method": method}
    pipeline.run(
        stages.recommendations, RECOMMENDATIONS, [users, vectors], **search_params
    )
    return pipeline.lake.read(RECOMMENDATIONS, pipeline.categories)


@dataclass(frozen=True)
class _IncrementalPipeline:
    lake: Lake
    source: str
    categories: list[str]

    def land(self, kind: str) -> Fingerprints:
        """Ingest one source kind for the categories whose source files have changed."""
        source_fingerprints = {
            c: files.listing_digest(
                self.lake.spark, landing.get_source_path(self.source, kind, c)
            )
            for c in self.categories
        }

        def land_categories(lake: Lake, categories: Sequence[str]) -> None:
            landing.land(lake, self.source, kind, categories)

        return self.run(land_categories, Dataset(LANDED, kind), [source_fingerprints])

    def run(
        self,
        stage: Callable[..., Any],
        output: Dataset,
        inputs: list[Fingerprints],
        **params: Any
    ) -> Fingerprints:
        """Run a stage for its stale categories and return the fingerprints of all categories."""
        fingerprints = {
            c: hashlib.sha256(
                repr(([fp[c] for fp in inputs], params)).encode()
            ).hexdigest()
            for c in self.categories
        }
        stale = [
            c
            for c in fingerprints
            if self.lake.finished_stamp(output, c) != fingerprints[c]
        ]
        logger.info(
            "%s/%s: %d of %d categories to do", *output, len(stale), len(fingerprints)
        )
        if stale or not files.exists(self.lake.spark, self.lake.path(output)):
            stage(self.lake, stale, **params)
        for category in stale:
            self.lake.mark_finished(output, category, fingerprints[category])
        return fingerprints
