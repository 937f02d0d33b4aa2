"""Text cleaning and tokenization.

The two cleaning functions differ intentionally. ``flatten_list_text`` removes list punctuation and
is used for item vectors ("men's" becomes "mens"). ``normalize_text`` replaces every symbol with a
space and is used for titles ("men's" becomes "men s").
"""

from collections.abc import Sequence
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.columns import ColumnOrName, as_column

# Patterns removed during cleaning: list brackets and quotes, markup tags, and symbols.
LIST_PUNCTUATION_PATTERN = r"""[\[\]'"]"""
TAG_PATTERN = r"<[^>]+>"
SYMBOL_PATTERN = r"[^a-z0-9\s]"

ASCII_WHITESPACE = " \t\n\v\f\r"


def join_entries(entries: ColumnOrName) -> Column:
    """Join the non-null entries of an array with a comma and a space."""
    return F.array_join(entries, ", ")


def flatten_list_text(text: ColumnOrName) -> Column:
    """Remove square brackets and single and double quotes, keeping commas. Null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), LIST_PUNCTUATION_PATTERN, "")


def truncate_text(text: ColumnOrName, max_length: int | None) -> Column:
    """Truncate to ``max_length`` code points, even mid-word; ``None`` disables truncation."""
    return as_column(text) if max_length is None else F.substring(text, 1, max_length)


def combine_text(*texts: ColumnOrName) -> Column:
    """Concatenate text columns with single spaces. Empty strings keep their separator."""
    return F.concat_ws(" ", *texts)


def lowercase(text: ColumnOrName) -> Column:
    """Convert text to lowercase using Unicode rules."""
    return F.lower(text)


def strip_tags(text: ColumnOrName) -> Column:
    """Replace each markup tag with a space, preserving entities and the text between tags."""
    return F.regexp_replace(text, TAG_PATTERN, " ")


def strip_symbols(text: ColumnOrName) -> Column:
    """Replace each character other than a-z, 0-9 and whitespace with a space."""
    return F.regexp_replace(text, SYMBOL_PATTERN, " ")


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive Unicode whitespace into one space, and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def normalize_text(text: ColumnOrName) -> Column:
    """Strip markup and normalize to lowercase words of a-z and 0-9 separated by single spaces."""
    return collapse_whitespace(strip_symbols(strip_tags(lowercase(text))))


def split_tokens(text: ColumnOrName) -> Column:
    """Split on single spaces. An empty string yields one empty token."""
    return F.split(text, " ")


def tokenize_text(text: ColumnOrName) -> Column:
    """Return the tokens of the normalized text; empty for null or text with no letters or digits."""
    plain_text = strip_tags(lowercase(F.coalesce(text, F.lit(""))))
    return F.regexp_extract_all(plain_text, F.lit("[a-z0-9]+"), 0)


def tokenize(text: ColumnOrName, keep_empty: bool = True) -> Column:
    """Lowercase and split on every whitespace character, as MLlib's ``Tokenizer`` does.

    Punctuation stays attached. Consecutive whitespace produces empty tokens, except at the end.
    Null input yields an empty array.
    """
    text = as_column(text)
    tokens = F.split(F.rtrim(lowercase(text), F.lit(ASCII_WHITESPACE)), r"\s")
    tokens = F.when(~text.rlike(r"\A\s++\z"), tokens).otherwise(
        F.array().cast("array<string>")
    )
    return tokens if keep_empty else F.array_remove(tokens, "")


@cache
def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(
    tokens: ColumnOrName, words: Sequence[str] | None = None
) -> Column:
    """Remove stop words from lowercase tokens, preserving order and duplicates."""
    stop_words = english_stop_words() if words is None else words
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))
