"""Materialize intermediate results so that they survive executor loss.

All data is written to the shared directory set by ``spark.checkpoint.dir``, in one of two ways.
``checkpointed`` is cheaper for wide rows that are read back in full. ``staged`` writes Parquet,
which supports pruning and gives the optimizer accurate size statistics. Iterative algorithms need
those, because size estimates are multiplied at every join and a checkpoint inherits them.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.files import TemporaryFolder

Result = TypeVar("Result")

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which must be configured unless run locally."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shelfwise-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory, removed when the scratch scope or application ends."""
    temp_dir = TemporaryFolder(spark, get_scratch_root(spark), purpose)
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch directories created in this scope on exit, as long-running streams require."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def bind_scratch_scope(func: Callable[..., Result]) -> Callable[..., Result]:
    """Bind ``func`` to the current scratch scope, for use in another thread or a later call."""
    context = copy_context()
    return lambda *args: context.copy().run(func, *args)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table."""
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "staged")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def spooled(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame like ``checkpointed``, freeing disk space as early as possible.

    Upstream shuffle files are removed immediately rather than at a later garbage collection.
    Inside ``scratch_scope`` this uses ``staged`` instead, as a checkpoint would outlive the scope.
    """
    if _cleanup_stack.get() is not None:
        return staged(rows)
    copy_df = rows.select("*")
    checkpointed_df = checkpointed(copy_df)
    copy_df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df
