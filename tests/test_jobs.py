"""Test batch jobs on synthetic files: failures, reruns, restarts and the CLI."""

import gzip
import json
from pathlib import Path

import pytest

from shelfwise import cli
from shelfwise.operators import cleaning
from shelfwise.plans import chain, conversion, landing, stages
from shelfwise.queries import ingest
from shelfwise.schemas import ITEM_SCHEMA
from shelfwise.sources.lake import LANDED_REVIEWS, RECOMMENDATIONS, Lake
from tests.builders import (
    write_source_file,
    make_item_line,
    parquet_files,
    make_review_line,
)
from tests.helpers import assert_rows, collect_rows, table

PLAN_SCHEMA = "dataset_id bigint, category string, kind string, is_skipped boolean"
PLAN = [
    (1, "Toys", "review", False),
    (2, "Toys", "meta", False),
    (3, "Tools", "review", False),
]
RECOMMENDATION_ROWS = [("Toys", "u1", [("i1", 0.0)]), ("Toys", "u2", [("i2", 0.0)])]


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    reviews = [
        make_review_line("u1", "i1"),
        "",
        '{"cut',
        make_review_line("u2", "i2"),
        "{}",
    ]
    write_source_file(source_dir, "review", "Toys", reviews)
    write_source_file(
        source_dir,
        "meta",
        "Toys",
        [make_item_line("i1", "red kite"), make_item_line("i2", "blue ball")],
    )
    write_source_file(source_dir, "review", "Tools", [make_review_line("u1", "saw")])
    return str(source_dir)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture
def land(spark, source, target):
    def run_plan(plan=PLAN, resume=False):
        report_df = landing.run_landing_plan(
            spark, source, target, table(spark, plan, PLAN_SCHEMA), resume
        )
        metrics_df = report_df.select(
            "category", "kind", "status", "stored_rows", "rejected_lines"
        )
        results_by_dataset = {row[:2]: row[2:] for row in collect_rows(metrics_df)}
        return [results_by_dataset[entry[1:3]] for entry in plan]

    return run_plan


def test_rerun_with_smaller_input_leaves_no_stale_rows(land, source):
    assert land() == [("landed", 3, 1), ("landed", 2, 0), ("landed", 1, 0)]
    write_source_file(source, "review", "Toys", [make_review_line("u3", "i1")])
    write_source_file(source, "review", "Tools", ["no object"])
    plan = [PLAN[0], (2, "Toys", "meta", True), PLAN[2]]
    assert land(plan) == [("landed", 1, 0), ("skipped", 2, 0), ("landed", 0, 1)]


def test_landing_failure_is_isolated_to_its_category(land, source, caplog):
    land()
    (
        write_source_file(source, "review", "Toys", ["{}"]) / "damaged.jsonl.gz"
    ).write_text("not gzip")
    write_source_file(source, "meta", "Tools", [])
    plan = [*PLAN, (4, "Tools", "meta", False), (5, "Games", "photo", False)]
    expected = [
        ("failed", 3, 0),
        ("abandoned", 2, 0),
        ("landed", 1, 0),
        *[("failed", 0, 0)] * 2,
    ]
    assert land(plan) == expected
    assert "Could not land review of Toys" in caplog.text


def test_resume_rewrites_only_incomplete_datasets(land, target, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    land([PLAN[0]])
    completed_files = parquet_files(target)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Lake, "mark_finished", raise_interrupt)
        land([PLAN[1]])
    incomplete_files = parquet_files(target) - completed_files

    assert land(resume=True) == [("kept", 3, 0), ("landed", 2, 0), ("landed", 1, 0)]
    assert completed_files <= parquet_files(target)
    assert incomplete_files and not incomplete_files & parquet_files(target)


def test_preview_skips_unreadable_dataset(spark, land, target, caplog):
    land()
    lake = Lake(spark, target)
    for path in parquet_files(lake.path(LANDED_REVIEWS, "Toys")):
        path.write_text("damaged for the test")
    preview_df = landing.preview_landed(lake).drop("record")
    assert_rows(
        preview_df, [("review", "Tools", 1), ("meta", "Toys", 1), ("meta", "Toys", 2)]
    )
    assert "Could not read review of Toys" in caplog.text


def test_preview_skips_unreadable_table(spark, data_dir, tmp_path, caplog):
    (tmp_path / "landed_reviews.parquet").write_text("damaged for the test")
    (tmp_path / "landed_items.parquet").symlink_to(
        Path(data_dir, "landed_items.parquet")
    )
    preview_df = ingest.preview_landed(spark, str(tmp_path))
    assert_rows(
        preview_df, ingest.preview_landed(spark, data_dir).filter("kind = 'meta'")
    )
    assert (
        not preview_df.isEmpty()
        and "Could not read the categories of review" in caplog.text
    )


def test_landing_preserves_fields_not_in_schema(spark, tmp_path, target):
    extra_fields = {"locale": 'd"e\n', "subtitle": None, "Title": [1.5, {"a:": "7:"}]}
    extra_fields |= {"é\\": True, "": 3}
    write_source_file(
        tmp_path,
        "meta",
        "Toys",
        [make_item_line("i1", "kite", **extra_fields), make_item_line("i2", "top")],
    )
    landed_df = landing.land(Lake(spark, target), str(tmp_path), "meta")
    other_fields_by_title = dict(
        collect_rows(landed_df.select("title", "other_fields"))
    )
    assert (
        json.loads(other_fields_by_title["kite"]) == extra_fields
        and other_fields_by_title["top"] is None
    )


@pytest.mark.parametrize(
    ("records", "wanted"),
    [
        (
            [{"details": {"Color": "red"}}, {"details": {"color": "blue"}}],
            [{"details": {"Color_2": "red"}}, {"details": {"color": "blue"}}],
        ),
        (
            [
                {"title": "a", "Title": 1, "title_2": "b"},
                {"TITLE": [{"a.b": 1, "A.b": 2}]},
            ],
            [
                {"title": "a", "Title_4": 1, "title_2": "b"},
                {"TITLE_3": [{"a.b": 1, "A.b_2": 2}]},
            ],
        ),
        (
            [
                {"category": "Saws", "raw_line": 1},
                {"line_status": 2, "_corrupt_record": 3},
            ],
            [
                {"category_2": "Saws", "raw_line_2": 1},
                {"line_status_2": 2, "_corrupt_record": 3},
            ],
        ),
    ],
)
def test_schema_inference_preserves_fields_with_name_collisions(
    spark, tmp_path, target, records, wanted
):
    source = str(
        write_source_file(tmp_path, "meta", "Toys", map(json.dumps, records)).parent
    )
    converted_df = conversion.convert_lines(spark, source, target)
    actual = [
        json.loads(row)
        for (row,) in converted_df.selectExpr("to_json(struct(*))").collect()
    ]
    assert len(actual) == 2 and all(
        {"category": "Toys", **row} in actual for row in wanted
    )
    assert_rows(
        conversion.reconcile_counts(spark, source, target),
        [("Toys", 2, 2, 0, 0, 0, True)],
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert spark.getActiveSession()._jsparkSession.equals(spark._jsparkSession)


def test_conversion_accounts_for_every_line(spark, tmp_path, target):
    invalid_lines = ['{"title": "cut', make_item_line("i3", "pen", price="from 14.50")]
    write_source_file(
        tmp_path,
        "meta",
        "Toys",
        [
            make_item_line("i1", "kite"),
            *invalid_lines,
            " ",
            make_item_line("i2", "ball"),
        ],
    )
    write_source_file(tmp_path, "meta", "Junk", ["[]"])
    source = str(tmp_path / "meta")
    converted_df = conversion.convert_lines(spark, source, target, ITEM_SCHEMA)
    assert_rows(converted_df.select("parent_asin"), [("i1",), ("i2",)])
    rejected_df = Lake(spark, target).read(conversion.REJECTED_LINES)
    assert_rows(
        rejected_df, [("Junk", "[]"), *(("Toys", line) for line in invalid_lines)]
    )
    assert_rows(
        conversion.reconcile_counts(spark, source, target),
        [("Toys", 5, 2, 2, 1, 3, False), ("Junk", 1, 0, 1, 0, 1, False)],
    )


@pytest.mark.parametrize(
    ("lines", "rows"), [([], []), (["{}", "junk"], [("Toys", None)])]
)
def test_conversion_handles_input_without_fields(spark, tmp_path, target, lines, rows):
    source = str(write_source_file(tmp_path, "meta", "Toys", lines))
    assert_rows(conversion.convert_lines(spark, source, target), rows)


def test_quarantine_raises_on_row_count_mismatch(spark, land, target, monkeypatch):
    land()
    lake = Lake(spark, target)
    assert_rows(stages.quarantine_reviews(lake).select("reason"), [("missing_user",)])
    monkeypatch.setattr(
        cleaning, "rejected_reviews", lambda landed_df: landed_df.limit(0)
    )
    with pytest.raises(RuntimeError, match="'Toys': 1"):
        stages.quarantine_reviews(lake)


def test_pipeline_rebuilds_only_missing_or_stale_partitions(
    spark, source, target, monkeypatch
):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    def run_and_get_rewritten_partitions():
        existing_files = parquet_files(target)
        assert_rows(
            chain.recommend_from_source(spark, source, target, fraction=1.0),
            RECOMMENDATION_ROWS,
        )
        return {
            (path.parts[-4], path.parts[-2])
            for path in parquet_files(target) - existing_files
        }

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stages, "recommendations", raise_interrupt)
        chain.recommend_from_source(spark, source, target, fraction=1.0)
    assert {stage for stage, _ in run_and_get_rewritten_partitions()} == {"serving"}
    assert run_and_get_rewritten_partitions() == set()
    write_source_file(source, "review", "Tools", [make_review_line("u9", "hammer")])
    assert {partition for _, partition in run_and_get_rewritten_partitions()} == {
        "category=Tools"
    }


def test_cli_filters_by_min_support(spark, tmp_path, target):
    lines = [make_review_line("u1", "i1")] * 2 + [
        make_review_line("u2", "i1"),
        make_review_line("u1", "i2"),
        "{",
    ]
    path = tmp_path / "Games.jsonl.gz"
    path.write_bytes(gzip.compress("\n".join(lines).encode()))
    assert (
        cli.main(
            ["min-support", str(path), target, "--min-item", "3", "--min-user", "2"]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(target), [("u1", "i1", 5.0, 1_600_000_000_000, "Games")] * 2
    )


def test_cli_runs_stages_individually(spark, tmp_path, source, target, capsys):
    plan_path = str(tmp_path / "plan")
    table(spark, [*PLAN, (4, "Tools", "meta", False)], PLAN_SCHEMA).write.parquet(
        plan_path
    )
    assert cli.main(["land", source, target, plan_path]) == 1
    assert "There are no source lines" in capsys.readouterr().out
    for command, *options in (
        ["clean-reviews", "--null-tokens", "None"],
        ["clean-items"],
        ["item-vectors"],
        ["user-profiles", "--fraction", "1"],
        ["recommend", "--method", "lsh"],
    ):
        assert cli.main([command, target, *options, "--categories", "Toys"]) == 0
    assert_rows(Lake(spark, target).read(RECOMMENDATIONS), RECOMMENDATION_ROWS)
