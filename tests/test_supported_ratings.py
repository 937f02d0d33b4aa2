"""Tests that the minimum-support filter is not recomputed when its result is reused."""

from shelfwise.queries import recommendations
from tests.builders import write_sample_dataset
from tests.helpers import get_physical_plan, collect_rows


def test_profiles_are_built_from_materialized_interactions(
    spark, tmp_path, monkeypatch
):
    input_dfs = []
    original = recommendations.user_profiles
    monkeypatch.setattr(
        recommendations,
        "user_profiles",
        lambda *args: input_dfs.append(args[0]) or original(*args),
    )
    assert collect_rows(
        recommendations.recommend_from_titles(
            spark, write_sample_dataset(spark, tmp_path)
        )
    )
    assert "Exchange" not in get_physical_plan(input_dfs[0])
    assert input_dfs[0].count() == 100
