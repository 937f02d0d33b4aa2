"""Helpers for locating tokenizer files and building a tokenizer once per Python worker."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

MAX_VOCABULARY_BYTES = 64 * 2**20

Built = TypeVar("Built")


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file, which must be small enough to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes.")
    return Path(path).read_text(encoding="utf-8")


def broadcast_factory(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``factory(*args)`` once per worker and caches the result.

    The arguments are broadcast, so executors do not need the tokenizer files. Workers retain
    broadcast values between tasks, so the instance and its caches are reused.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
