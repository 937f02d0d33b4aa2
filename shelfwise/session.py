"""SparkSession builder with defaults tuned for these jobs.

The library works with any session and never changes its configuration. This builder is for the
CLI and for callers that do not have a session yet.
"""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow rows often expand into vectors after a shuffle, so small partitions are worth keeping.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs reuse more generated code than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def object_store_settings(environ: Mapping[str, str]) -> dict[str, str]:
    """Return ``s3a://`` settings for the S3-compatible store configured in the environment.

    Credentials are not set here: the S3A connector resolves them from ``AWS_ACCESS_KEY_ID`` and
    ``AWS_SECRET_ACCESS_KEY``, or from the instance's IAM role.
    """
    settings = {}
    if endpoint := environ.get("AWS_ENDPOINT_URL"):
        settings["spark.hadoop.fs.s3a.endpoint"] = endpoint
        settings["spark.hadoop.fs.s3a.path.style.access"] = "true"
    if region := environ.get("AWS_REGION"):
        settings["spark.hadoop.fs.s3a.endpoint.region"] = region
    return settings


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Resource sizing is left to ``spark-submit``."""
    settings = {**SETTINGS, **object_store_settings(os.environ), **(overrides or {})}
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("shelfwise").config(map=settings).getOrCreate()
    )
