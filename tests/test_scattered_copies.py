"""Test deduplication of vectors spread across many partitions."""

from shelfwise.search import copies, neighbors
from shelfwise.search.matching import match_vectors
from tests.builders import make_vector_table
from tests.helpers import assert_rows
from tests.shuffles import measure_shuffle_bytes


def test_shuffles_one_vector_per_duplicate_group(spark, monkeypatch):
    spooled_dfs, original_spooled = [], copies.spooled
    monkeypatch.setattr(
        copies, "spooled", lambda df: spooled_dfs.append(df) or original_spooled(df)
    )
    values_expr = "transform(sequence(0, 499), n -> 2 + sin(n + 500 * (id % 50)))"
    users_df = spark.range(0, 400, 1, 8).selectExpr(
        "'A' AS category",
        "string(1000 + id) AS id",
        f"named_struct('size', 10000, 'indices', sequence(0, 499), 'values', {values_expr}) AS vector",
    )
    match_vectors(
        users_df,
        make_vector_table(spark, {("A", "i"): {0: 1}}),
        1.0,
        neighbors.EXACT_SEARCH,
    )
    (deduplicated_df,) = spooled_dfs
    deduplicated_df = deduplicated_df.selectExpr(
        "leader", "copies", "size(vector.values)"
    )
    assert 0 < measure_shuffle_bytes(spark, deduplicated_df.collect) < 2 * 50 * 500 * 12
    assert_rows(deduplicated_df, [(str(1000 + n), 8, 500) for n in range(50)])
