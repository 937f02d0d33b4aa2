"""Tests that source files stay compressed and are repartitioned only if their sizes are skewed."""

import gzip
from pathlib import Path
from urllib.parse import urlparse

import pytest

from shelfwise.plans import chain
from shelfwise.queries import recommendations
from shelfwise.schemas import META, REVIEW
from shelfwise.sources.frames import repartition_scan
from shelfwise.sources.json_lines import read_lines
from tests.builders import write_sample_dataset
from tests.helpers import assert_rows, get_physical_plan


def test_pipeline_receives_all_lines_as_gzip_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        chain, "recommend_from_source", lambda _, source, target: source
    )
    source = recommendations.recommend_from_source(
        spark, write_sample_dataset(spark, tmp_path)
    )
    assert {part.suffix for part in Path(urlparse(source).path).rglob("part-*")} == {
        ".gz"
    }
    for kind, table_name in ((REVIEW, "review_lines"), (META, "item_lines")):
        lines = spark.read.parquet(f"{tmp_path}/{table_name}.parquet").drop("line_id")
        assert_rows(read_lines(spark, f"{source}/{kind}"), lines)


@pytest.mark.parametrize("first_lines", [10, 100_000])
def test_gzip_scan_is_repartitioned_only_when_skewed(
    spark, tmp_path, monkeypatch, first_lines
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    for file_index, line_count in enumerate([first_lines, 10, 10, 10]):
        text = "\n".join(map(str, range(line_count)))
        (tmp_path / f"Toys.{file_index}.gz").write_bytes(gzip.compress(text.encode()))
    lines = repartition_scan(read_lines(spark, str(tmp_path)))
    assert ("Exchange" in get_physical_plan(lines)) == (first_lines > 10)
    assert lines.count() == first_lines + 30
