"""Test the scratch disk usage of a similarity search."""

import random
from pathlib import Path
from urllib.parse import urlparse

from shelfwise.operators import recommend
from shelfwise.scratch import get_scratch_root
from tests import brute_force
from tests.builders import make_vector_table
from tests.helpers import assert_rows


def test_profiles_on_disk_are_smaller_than_uncompressed_weights(spark):
    rng = random.Random(1)
    weights = [rng.uniform(1, 8) for _ in range(300)]
    users = {
        ("AB"[n % 2], f"u{n}"): {
            f: weights[f % 300] for f in rng.sample(range(5000), 200)
        }
        for n in range(2000)
    }
    items = dict(list(users.items())[:4])
    profiles_df = make_vector_table(spark, users, "user_id").coalesce(1)
    scratch_root = Path(urlparse(get_scratch_root(spark)).path)
    existing_dirs = set(scratch_root.iterdir())
    matches = recommend.match_profiles(
        profiles_df, make_vector_table(spark, items, "parent_asin")
    )
    new_files = [
        path
        for directory in set(scratch_root.iterdir()) - existing_dirs
        for path in directory.iterdir()
    ]
    assert sum(path.stat().st_size for path in new_files) < 6 * 200 * len(users)
    assert_rows(
        recommend.flatten_pairs(matches), brute_force.find_close_pairs(users, items)
    )
