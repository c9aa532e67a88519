"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns, and empty input produces empty output. Every stage processes
full texts of any length, and its internal columns never collide with user columns. When a text is
shortened, ``n_chars`` is updated if it matched the original length and is otherwise unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from orgdata.llm.mixing import cyclic_weights, mix_sources
from orgdata.llm.packing import pack_documents
from orgdata.llm.quality import filter_by_quality, train_quality_model
from orgdata.llm.queries import END_ID, SOURCE_WEIGHTS, TOKENIZER, read_table
from orgdata.llm.simhash import drop_near_duplicates
from orgdata.llm.substrings import strip_repeated_passages
from orgdata.llm.tokens import resolve_tokenizer_path
from orgdata.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the hard rules or by a model trained on the ``labels`` table.

    Null and empty texts are dropped. Rows are scored independently; duplicates get the same result.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicate_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group. Rows with a null id are dropped.

    Null and empty texts form one group. If several rows tie for the lowest id, only one is kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, dropping documents that become empty.

    Null and empty inputs are kept. Rows with equal or null ids do not deduplicate each other.
    """
    return _apply_and_update_lengths(partial(strip_repeated_passages, window=50), docs)


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each row is a full text or one contiguous passage.

    Null and empty texts are dropped, and null is treated as its own source. Duplicate rows and rows
    that share an id are treated as separate documents.
    """
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return _apply_and_update_lengths(
        lambda df: mix_sources(df, weights).documents(), docs
    )


def pack_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the token ids as segments of packed 2,048-token sequences.

    A null or empty text yields only the end token. Duplicate rows and ids are packed separately.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), end_id=END_ID, window=2048
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicate_docs),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", mix_corpus),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), bulky=True)
    return docs


def _apply_and_update_lengths(
    transform: Callable[[DataFrame], DataFrame], docs: DataFrame
) -> DataFrame:
    """Apply ``transform`` and recompute ``n_chars`` where it matched the original text length."""
    dtype = docs.schema["n_chars"].dataType if "n_chars" in docs.columns else None
    if not isinstance(dtype, IntegralType):
        return transform(docs)
    length_info = expr("struct(n_chars AS given, n_chars = length(text) AS is_length)")
    new_length = expr("if(n_chars.is_length, length(text), n_chars.given)").cast(dtype)
    return transform(docs.withColumn("n_chars", length_info)).withColumn(
        "n_chars", new_length
    )
