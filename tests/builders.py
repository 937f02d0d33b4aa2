"""Builders for small synthetic test datasets."""

import json
import random
from pathlib import Path

from shelfwise.schemas import ITEM_SCHEMA, REVIEW_SCHEMA
from tests.brute_force import WIDTH
from tests.helpers import table

VECTOR_TYPE = "struct<size:int, indices:array<int>, values:array<double>>"
LINE_SCHEMA = "line_id bigint, category string, raw_line string"
RATING_SCHEMA = "user_id string, parent_asin string, rating double, timestamp bigint"


def make_vector_table(spark, vectors, id_column="id"):
    """Build a DataFrame of sparse vectors from ``{(category, id): {feature: weight}}``."""
    rows = [
        (
            *key,
            (
                WIDTH,
                sorted(vector),
                [float(vector[feature]) for feature in sorted(vector)],
            ),
        )
        for key, vector in vectors.items()
    ]
    return table(
        spark, rows, f"category string, {id_column} string, vector {VECTOR_TYPE}"
    )


def make_vector_clusters(prefix, count, seed):
    """Generate clustered vectors, a third of which are scalar multiples of the same vector.

    Includes zero vectors and vectors with negative weights or many features.
    """
    rng, vectors = random.Random(seed), {}
    for index in range(count):
        cluster = rng.randrange(8)
        vector = {
            cluster * 10 + feature: rng.uniform(1, 4)
            for feature in rng.sample(range(10), 7)
        }
        vector |= {
            rng.randrange(100, 400): rng.uniform(-1, 2)
            for _ in range(rng.choice([3, 60]))
        }
        if index % 3 == 0:
            factor = rng.choice([1, 3, 5])
            vector = {feature: factor * (feature + 0.1) for feature in range(8)}
        vectors[rng.choice("AAAB"), f"{prefix}{index}"] = (
            {} if index % 50 == 1 else vector
        )
    return vectors


def make_review_line(user, item, rating=5.0, timestamp=1_600_000_000_000, **fields):
    review = {
        "user_id": user,
        "parent_asin": item,
        "rating": rating,
        "timestamp": timestamp,
    }
    return json.dumps(review | fields)


def make_item_line(item, title, **fields):
    return json.dumps({"parent_asin": item, "title": title} | fields)


def make_line_table(spark, lines, category="Toys"):
    """Build a DataFrame of raw input lines from ``{line_id: line}``."""
    return table(
        spark,
        [(line_id, category, line) for line_id, line in lines.items()],
        LINE_SCHEMA,
    )


def write_source_file(source_dir, kind, category, lines):
    """Write a JSON Lines file without a trailing newline."""
    partition_dir = Path(source_dir, kind, f"category={category}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / "lines.jsonl").write_text("\n".join(lines))
    return partition_dir


def write_sample_dataset(spark, data_dir):
    """Write a synthetic dataset in which all items and all users are distinct."""

    def write_table(name, rows, schema):
        table(spark, rows, schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )

    items = [
        {"parent_asin": f"i{n}", "title": f"kind{n % 4} " * 3 + f"no{n}"}
        for n in range(24)
    ]
    reviews = [
        {"user_id": f"u{n}", "parent_asin": f"i{(n + 4 * step) % 20}", "rating": rating}
        for n in range(20)
        for step, rating in enumerate("34555")
    ]
    for kind, records, schema in (
        ("item", items, ITEM_SCHEMA),
        ("review", reviews, REVIEW_SCHEMA),
    ):
        string_schema = ", ".join(
            f"{name} string" for name in ["category", *schema.names]
        )
        write_table(
            f"landed_{kind}s",
            [("Toys", *map(r.get, schema.names)) for r in records],
            string_schema,
        )
        lines = [
            (line_id, "Toys", json.dumps(record))
            for line_id, record in enumerate(records)
        ]
        write_table(f"{kind}_lines", lines, LINE_SCHEMA)
    write_table(
        "typed_items",
        [tuple(map(item.get, ITEM_SCHEMA.names)) for item in items],
        ITEM_SCHEMA,
    )
    ratings = [(r["user_id"], r["parent_asin"], float(r["rating"]), 0) for r in reviews]
    write_table("typed_ratings", ratings, RATING_SCHEMA)
    return str(data_dir)


def parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))
