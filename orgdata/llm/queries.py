"""Table-level queries for each corpus operator, with large outputs replaced by hashes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from orgdata.llm import chat, urls
from orgdata.llm.alignment import align_tokens, score_links
from orgdata.llm.collocations import top_collocations, find_collocations
from orgdata.llm.frames import with_small_batches, empty_if_null, words
from orgdata.llm.katz import train_katz_model
from orgdata.llm.mixing import cyclic_weights, mix_sources
from orgdata.llm.neighbours import build_index
from orgdata.llm.packing import chunk_documents, pack_chunks
from orgdata.llm.quality import score_quality, train_quality_model
from orgdata.llm.segmentation import train_unigram_model
from orgdata.llm.sharding import assign_shards
from orgdata.llm.simhash import find_near_duplicate_groups
from orgdata.llm.substrings import remove_repeated_passages
from orgdata.llm.suffix_dedup import remove_repeated_strings
from orgdata.llm.tokens import resolve_tokenizer_path
from orgdata.session import transfer_to_session
from orgdata.sources.tables import table_path
from orgdata.storage.scratch import materialize

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER, END_ID = "byte_bpe_50k.json", 1
OTHER_TOKENIZER = "piece_bpe_32k.model"

URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours of every 20th vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.where("vec_id % 20 = 0"), 20)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    text = empty_if_null("text")
    docs = read_table(spark, data_dir, "documents")
    columns = ["doc_id", crc32(text).alias("text_crc32")]
    return assign_shards(
        docs, 8, group=text, size=octet_length(text) + 1, columns=columns
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on 90% of documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = train_katz_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents; hash the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept_hash = sha2(array_join(words("text"), " "), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", kept_hash
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs, resolve_tokenizer_path(TOKENIZER), end_id=END_ID)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using ``URL_RULES``, falling back to a URL-based quality model.

    The model predicts from the URL whether the quality filter rejects the page's text. 20% of hosts
    are ``held_out`` from training so that ``log_odds`` can be evaluated against ``text_rejected``.
    """
    texts = read_table(spark, data_dir, "pages").withColumn(
        "text", urls.extract_visible_text("html")
    )
    train_dfs = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = score_quality(
        texts.select("page_id", "url", "text"), train_quality_model(*train_dfs)
    )
    held_out = (crc32(urls.extract_url_host()) % 5 == 0).alias("held_out")
    pages = materialize(
        scored.select("page_id", "url", held_out, expr("NOT kept AS blocked"))
    )

    unigrams = train_unigram_model(texts, urls.NEUTRAL_WORDS)
    model = urls.train_url_model(pages.where("NOT held_out"), unigrams)
    classified = urls.classify_urls(
        pages, spark.createDataFrame(pa.Table.from_pylist(URL_RULES)), model
    )
    verdict_cols = ["page_id", "host", "path", "rule", "verdict"]
    return classified.selectExpr(
        *verdict_cols, "log_odds", "held_out", "blocked AS text_rejected"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used per document in a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality rules and model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigrams and trigrams by cohesion (minimum count 10)."""
    return top_collocations(
        find_collocations(read_table(spark, data_dir, "documents")), 2000
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes removed as duplicates of earlier documents; hash the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs, length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score the alignment links by frequency."""
    docs = with_small_batches(read_table(spark, data_dir, "documents"))
    tokenizer_paths = map(resolve_tokenizer_path, (TOKENIZER, OTHER_TOKENIZER))
    aligned = align_tokens(docs, *tokenizer_paths, outputs=["groups", "links"])
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return transfer_to_session(spark, scored).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as examples, then parse and summarize their turns and training targets.

    Turns are parsed from a conversation's longest example; ``formatted_chars`` covers all examples.
    """
    examples = chat.expand_conversations(turns, keep_unanswered=True)
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    parsed = examples.withColumn(
        "turns", when(col("is_last"), chat.parse_turns("text"))
    ).select(
        "conv_id",
        array_size("turns").cast("long").alias("turns_read"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        struct("n_turns", chat.extract_target().alias("text")).alias("target"),
        length("text").alias("chars"),
    )
    target_text = array_join(sort_array(collect_list("target"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max("turns_read").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        length(target_text).cast("long").alias("loss_chars"),
        sha2(target_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
