"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' intermediate and output columns, plus two that need quoting.
CLASHING_NAMES = (
    "row key others size copies draw score statistics ids kept keep_id text_hash part node shard "
    "slot group target weight n_tokens fingerprint a.b c`d"
).split()


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's  42\tdegrees,\n\n  isn't it?!  ",
    "İstanbul ΟΔΟΣ Straße ǅ é J̌ ́ ﬁn Å",
    "no break em\u0085next\x1cfile line\0null",
    "日本語のテキスト 🙂🙂 Привет ٣٤",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 3000 + " " * 500 + "!" * 700,
    generate_text("long", 40_000),
]

# Edge-case texts, an exact duplicate row, an id with two texts, and rows with a null id or source.
EDGE_CASE_ROWS = [
    *((7 * index - 20, text, "web") for index, text in enumerate(EDGE_CASE_TEXTS)),
    *[(100, "the same row twice", "books")] * 2,
    (101, "one text of a shared id", "books"),
    (101, "another text of that id", None),
    (None, "a text without an id", None),
    (2**62, "a text without an id", "web"),
]


def documents_of(spark, rows):
    """Build a multi-partition DataFrame with extra columns that must not affect the operators."""
    extra_columns = [F.lit(name).alias(name) for name in CLASHING_NAMES]
    extra_columns.append(
        F.create_map(F.lit("maps"), F.lit("have no order")).alias("attributes")
    )
    return (
        table(spark, rows, DOCUMENT_SCHEMA).repartition(5).select("*", *extra_columns)
    )


def select_document_columns(documents):
    return documents.select("doc_id", "text", "source")


def stored_rows(data_dir, table_name="documents", columns=("doc_id", "text", "source")):
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
