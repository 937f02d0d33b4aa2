"""Test helper for measuring shuffle write size."""

from pathlib import Path


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the total size in bytes of the new shuffle data files on disk."""

    def list_shuffle_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            path
            for path in disk_manager.getAllFiles().mkString("|").split("|")
            if path.endswith(".data")
        }

    existing_files = list_shuffle_files()
    action()
    return sum(
        Path(path).stat().st_size for path in list_shuffle_files() - existing_files
    )
