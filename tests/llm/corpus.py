"""Synthetic documents and pure-Python reference text helpers for testing the operators."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE two\nThree",
    "  Ærø ÆRØ ærø\xa0x \x1c \x85 日本語 😀 a\x00b  ",
    "<s> </s> <|endoftext|> it's  \u2003 x\u3000 y",
    "x" * 30_000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row size version fingerprint copy cut starts verdict group member slot _route _slice a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words, vocabulary=3000):
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def documents(spark, rows, partitions=3):
    """Create a repartitioned DataFrame from (``doc_id``, ``text``) rows."""
    return make_df(spark, "doc_id long, text string", list(rows)).repartition(
        partitions
    )


def with_conflicting_columns(rows):
    return rows.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_input_columns_preserved(row, replaced=()):
    assert all(
        row[name] == f"own {name}"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced
    )


def records(rows):
    return rows.toArrow().to_pylist()


def read_sample_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
