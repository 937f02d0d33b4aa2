"""Expected recommender results for a dataset, computed without Spark."""

from functools import cached_property

from shelfwise.queries.cleaning_sql import CLEAN_ITEMS, CLEAN_REVIEWS
from shelfwise.queries.interactions_sql import LATEST_RATINGS
from tests import brute_force
from tests.helpers import collect_sql_rows


class ExpectedResults:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def select(self, columns, subquery):
        return collect_sql_rows(f"SELECT {columns} FROM ({subquery})", self.data_dir)

    def documents_of(self, clean_items_sql):
        rows = self.select("category, parent_asin, combined_text", clean_items_sql)
        return [
            (category, item, brute_force.tokenize(text))
            for category, item, text in rows
        ]

    @cached_property
    def reviews(self):
        columns = "category, user_id, parent_asin, rating, epoch(timestamp)"
        return self.select(columns, CLEAN_REVIEWS)

    @cached_property
    def seen(self):
        return {review[:3] for review in self.reviews}

    @cached_property
    def documents(self):
        return self.documents_of(CLEAN_ITEMS)

    @cached_property
    def vectors(self):
        return brute_force.item_vectors(self.documents)

    @cached_property
    def profiles(self):
        return brute_force.profiles(self.reviews, self.vectors)

    @cached_property
    def pairs(self):
        return brute_force.find_close_pairs(self.profiles, self.vectors)

    @cached_property
    def unseen_lists(self):
        return brute_force.top(self.pairs, skip=self.seen)

    @cached_property
    def ratings(self):
        """The latest ``(user, item, rating, timestamp)`` rows from the typed catalogue."""
        return self.select("user_id, parent_asin, rating, timestamp", LATEST_RATINGS)
