"""An n-gram language model with Katz backoff (Katz, 1987), trained and applied on Spark.

    P(w | h) = discounted count(h w) / total(h)                 if h w was seen
             = backoff(h) * P(w | h without its first token)    otherwise

Counts use Good-Turing discounting, and ``backoff(h)`` normalizes P(. | h) to sum to one. No
training n-grams are pruned. Counts and contexts are stored in partitioned tables; only the
discounts and a few totals are kept outside them.

Texts are lowercased (ASCII only) and tokenized into words plus an end marker, so a null or empty
text consists of the end marker alone. Every row is counted and scored, even if its ID is duplicated
or null. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from orgdata.llm.batches import (
    EncodedWords,
    to_list_array,
    lengths_to_offsets,
    iter_text_blocks,
)
from orgdata.llm.ngram_tables import (
    PACKET_SCHEMA,
    REQUEST_SCHEMA,
    Ngrams,
    NgramTable,
    ShuffleRoute,
    iter_rows,
    pack_array,
    pack_keys,
    read_responses,
    unpack_array,
    unpack_keys,
)
from orgdata.llm.parcels import FAN_OUT
from orgdata.storage.files import Location
from orgdata.storage.scratch import materialize_with_metrics

# Words never contain tabs, so they cannot collide with these markers.
START, END = "<s>\t", "</s>\t"

BLOCK_BYTES = 8 * 1024 * 1024

_COUNTS = ("count",)
_CONTEXTS = ("total", "backoff")
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class ModelSummary:
    """Model parameters stored outside the n-gram tables.

    ``discounts[n - 1][r]`` is the discount factor for an n-gram seen ``r`` times; the last entry
    applies to all larger ``r``. The probability mass discounted from the unigrams is shared by
    ``unseen_words`` out-of-vocabulary words, enough that none is more likely than a word seen once.
    """

    partitions: int
    tokens: int
    vocabulary: int
    unigram_total: float
    unseen_words: int
    unseen_probability: float
    discounts: list[list[float]]
    fan_out: int = FAN_OUT

    @property
    def route(self) -> ShuffleRoute:
        return ShuffleRoute(self.partitions, self.fan_out)

    @property
    def order(self) -> int:
        return len(self.discounts)

    def probability(
        self, lookup: Callable[[str], np.ndarray], order: int
    ) -> np.ndarray:
        """Compute a block's token probabilities; ``lookup`` returns a table's per-token values."""
        (count,) = lookup(f"counts{order}")
        if order == 1:
            total = self.unigram_total
            fallback = self.unseen_probability
        else:
            lower_order_prob = self.probability(lookup, order - 1)
            total, backoff = lookup(f"contexts{order}")
            fallback = np.where(total > 0, backoff, 1) * lower_order_prob
        discounted = apply_discounts(count, self.discounts[order - 1])
        return np.where(count > 0, discounted / np.maximum(total, 1), fallback)


@dataclass(frozen=True)
class KatzModel:
    """A summary plus the tables ``counts1`` to ``countsN`` and ``contexts2`` to ``contextsN``."""

    summary: ModelSummary
    tables: dict[str, NgramTable]

    def score(
        self,
        docs: DataFrame,
        *,
        base_smoothing: float = 0.1,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and log10 probability ``score``.

        ``base_score`` is a baseline from a unigram model with additive ``base_smoothing``.
        """
        summary = self.summary
        base_total = summary.tokens + base_smoothing * (summary.vocabulary + 1)

        def score_block(
            block: pa.Table, _: Ngrams, lookup: Callable[[str], np.ndarray]
        ) -> pa.Table:
            token_counts = pc.list_flatten(block["words"]).to_numpy() + 1
            sum_per_doc = partial(
                np.add.reduceat, indices=lengths_to_offsets(token_counts)[:-1]
            )
            score = sum_per_doc(np.log10(summary.probability(lookup, summary.order)))
            (count,) = lookup("counts1")
            return pa.table(
                {
                    "doc_id": pc.list_flatten(block["doc_ids"]),
                    "n_tokens": token_counts,
                    "n_known": sum_per_doc(count > 0),
                    "base_score": sum_per_doc(
                        np.log10((count + base_smoothing) / base_total)
                    ),
                    "score": score,
                }
            )

        blocks, num_blocks = _materialize_blocks(docs, block_bytes)
        get_ngrams = partial(_extract_block_ngrams, order=summary.order)
        return self._evaluate(
            blocks, num_blocks, get_ngrams, score_block, _SCORES_SCHEMA
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory. The summary is written last and marks completion."""
        for name, table in self.tables.items():
            table.parcels.write.parquet(f"{path}/{name}")
        spark = self.tables["counts1"].parcels.sparkSession
        Location(spark, path).publish_text(
            "summary.json", json.dumps(asdict(self.summary))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        summary = ModelSummary(
            **json.loads((Location(spark, path) / "summary.json").read_text())
        )
        read_parquet = spark.read.schema(PACKET_SCHEMA).parquet
        return cls(
            summary,
            {
                name: NgramTable(read_parquet(f"{path}/{name}"), summary.route, columns)
                for name, (_, columns) in _layout(summary.order).items()
            },
        )

    def _evaluate(
        self,
        blocks: DataFrame,
        num_blocks: int,
        get_ngrams: Callable,
        finalize: Callable,
        schema: str,
    ) -> DataFrame:
        """Join each block's n-grams from ``get_ngrams`` to the tables, then apply ``finalize``."""
        partitions = self.summary.partitions
        layout = _layout(self.summary.order)
        stride = self.summary.route.strides[0]

        def build_requests(
            key_slice: slice, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                distinct = get_ngrams(block).distinct(key_slice, partitions)
                yield distinct.questions(block["block"][0].as_py(), stride)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            ngrams = get_ngrams(block)

            @cache
            def lookup(name: str) -> np.ndarray:
                key_slice, columns = layout[name]
                matched = responses.filter(pc.equal(responses["table"], name))
                return read_responses(
                    matched, len(columns), ngrams.distinct(key_slice, partitions)
                )

            return finalize(block, ngrams, lookup)

        responses = [
            self.tables[name]
            .answer(
                blocks.mapInArrow(partial(build_requests, key_slice), REQUEST_SCHEMA),
                num_blocks,
            )
            .withColumn("table", lit(name))
            for name, (key_slice, _) in layout.items()
        ]
        grouped_responses = reduce(DataFrame.unionByName, responses).groupBy("block")
        return (
            blocks.groupBy("block")
            .cogroup(grouped_responses)
            .applyInArrow(process_block, schema)
        )

    def _extend(self, counts: NgramTable, discounts: list[float]) -> KatzModel:
        """Build the model of the next higher order, deriving its backoff weights from this one."""
        summary = self.summary
        route = self.summary.route
        order = self.summary.order + 1

        def get_ngrams(packet: pa.Table) -> Ngrams:
            return Ngrams.parse(unpack_keys(packet["keys"]).flatten())

        def sum_by_context(
            packet: pa.Table, ngrams: Ngrams, lookup: Callable
        ) -> pa.Table:
            count = unpack_array(packet["numbers"][0].as_py(), float)
            lower_order_prob = summary.probability(lookup, summary.order)
            contexts = ngrams.distinct(slice(-1), summary.partitions)
            weights = count, count - apply_discounts(count, discounts), lower_order_prob
            sums = map(partial(np.bincount, contexts.places()), weights)
            sender = packet["block"][0].as_py()
            return pa.table(
                contexts.parcels(*sums, stride=route.strides[0], sender=sender)
            )

        packets = counts.parcels.withColumnRenamed("partition", "block")
        sums = self._evaluate(
            packets, summary.partitions, get_ngrams, sum_by_context, PACKET_SCHEMA
        )
        contexts = NgramTable.of_sums(sums, route, _CONTEXTS, _compute_backoff_weights)
        return KatzModel(
            replace(summary, discounts=[*summary.discounts, discounts]),
            self.tables | {f"counts{order}": counts, f"contexts{order}": contexts},
        )


def train_katz_model(
    docs: DataFrame,
    *,
    order: int = 2,
    max_discounted: int = 5,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> KatzModel:
    """Train on all n-grams up to ``order``. Counts above ``max_discounted`` are not discounted.

    ``block_bytes`` sets how much text a task holds at a time, and also sizes the table partitions.
    During training and scoring, a block sends at most ``fan_out`` packets per table, regardless of
    corpus size; by default one relay stage is added at 32 GiB, and a second at 128 TiB. Neither
    setting affects the probabilities. A model trained on no rows gives every token probability 1.
    """
    total_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0
    route = ShuffleRoute(total_bytes // block_bytes + 1, fan_out)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Block boundaries may change on retry, so all blocks of a task use the same relays.
        sender = TaskContext.get().partitionId()
        for block in iter_text_blocks(batches, block_bytes):
            ngrams = _extract_ngrams(
                EncodedWords.of(pc.ascii_lower(block["text"])), order
            )
            for length in range(1, order + 1):
                distinct = ngrams.distinct(slice(-length, None), route.partitions)
                packets = distinct.parcels(
                    distinct.counts, stride=route.strides[0], sender=sender
                )
                yield packets.append_column("length", pa.repeat(length, len(packets)))

    packets = docs.select("text").mapInArrow(
        count_ngrams, f"{PACKET_SCHEMA}, length long"
    )
    all_counts = NgramTable.of_sums(packets, route, _COUNTS)

    def get_counts(length: int) -> tuple[NgramTable, np.ndarray, np.ndarray]:
        table = all_counts.where(col("length") == length)
        return table, *_counts_of_counts(table, max_discounted + 2)

    unigrams, types, tokens = get_counts(1)
    summary = _summarise(
        route, types, tokens, good_turing_discounts(types, max_discounted)
    )
    model = KatzModel(summary, {"counts1": unigrams})
    for length in range(2, order + 1):
        table, types, _ = get_counts(length)
        model = model._extend(table, good_turing_discounts(types, max_discounted))
    return model


def good_turing_discounts(types: np.ndarray, max_discounted: int) -> list[float]:
    """Compute Katz discount factors by count; ``types[r]`` is the number of n-grams seen r times.

    Factors must lie strictly between 0 and 1. If the counts are too irregular for that, the cutoff
    is lowered. As a last resort, only singletons are discounted, by half.
    """
    for cutoff in range(max_discounted, 1, -1):
        if types[1 : cutoff + 2].all() and types[1] > (cutoff + 1) * types[cutoff + 1]:
            count = np.arange(1, cutoff + 1)
            turing_ratio = (count + 1) * types[count + 1] / (count * types[count])
            correction = (cutoff + 1) * types[cutoff + 1] / types[1]
            factors = (turing_ratio - correction) / (1 - correction)
            if ((factors > 0) & (factors < 1)).all():
                return [0.0, *factors.tolist(), 1.0]
    return [0.0, 0.5, 1.0]


def apply_discounts(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return counts * np.take(discounts, counts.astype(np.int64), mode="clip")


def _layout(order: int) -> dict[str, tuple[slice, tuple[str, ...]]]:
    """Map each table name, largest first, to its n-gram key slice and its value columns."""
    lengths = range(order, 0, -1)
    counts = {f"counts{n}": (slice(-n, None), _COUNTS) for n in lengths}
    return counts | {
        f"contexts{n}": (slice(-n, -1), _CONTEXTS) for n in lengths if n > 1
    }


def _reserve_unseen_mass(
    total: np.ndarray, leftover: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount where nothing was discounted, so unseen words get nonzero probability."""
    return total + (leftover == 0), leftover + (leftover == 0)


def _compute_backoff_weights(sums: np.ndarray) -> np.ndarray:
    """Return context totals and backoff weights: leftover mass over lower-order unseen mass."""
    total, leftover = _reserve_unseen_mass(sums[0], sums[1])
    return np.array(
        [total, leftover / total / np.maximum(1 - sums[2], np.finfo(float).eps)]
    )


def _summarise(
    route: ShuffleRoute, types: np.ndarray, tokens: np.ndarray, discounts: list[float]
) -> ModelSummary:
    factors = np.take(discounts, np.arange(len(tokens)), mode="clip")
    total, leftover = map(
        float, _reserve_unseen_mass(tokens.sum(), tokens @ (1 - factors))
    )
    unseen = math.floor(leftover / discounts[1]) + 1 if types.any() else 1
    sizes = route.partitions, int(tokens.sum()), int(types.sum())
    return ModelSummary(
        *sizes, total, unseen, leftover / total / unseen, [discounts], route.fan_out
    )


def _counts_of_counts(table: NgramTable, max_count: int) -> np.ndarray:
    """Count distinct n-grams and their occurrences by frequency, capping bins at ``max_count``."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packet in iter_rows(batches):
            counts = unpack_array(packet["numbers"][0].as_py(), float)
            bins = np.minimum(counts, max_count).astype(np.int64)
            types = np.bincount(bins)
            tokens = np.bincount(bins, counts).astype(np.int64)
            yield pa.record_batch(
                {"r": np.arange(len(types)), "types": types, "tokens": tokens}
            )

    histograms = table.parcels.select("numbers").mapInArrow(
        build_histograms, "r long, types long, tokens long"
    )
    result = np.zeros((2, max_count + 1), np.int64)
    for count, *sums in histograms.groupBy("r").sum("types", "tokens").collect():
        result[:, count] = sums
    return result


def _extract_ngrams(words: EncodedWords, length: int) -> Ngrams:
    """Extract the n-gram ending at each token, left-padding each text with start markers."""
    start_code = len(words.vocabulary)
    end_code = len(words.vocabulary) + 1
    columns = [np.insert(words.codes, words.offsets[1:], end_code)]
    for _ in range(length - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][lengths_to_offsets(words.counts + 1)[:-1]] = start_code
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([START, END], pa.binary())]
    )
    return Ngrams(vocabulary, columns)


def _materialize_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Materialize tokenized texts as numbered blocks, so all later stages see the same blocks."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            words = EncodedWords.of(pc.ascii_lower(block["text"]))
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(block["doc_id"], [len(block)]),
                    "words": to_list_array(words.counts, [len(block)]),
                    "vocabulary": pack_keys(words.vocabulary, [len(words.vocabulary)]),
                    "codes": [pack_array(words.codes)],
                }
            )

    schema = "doc_ids array<long>, words array<long>, vocabulary binary, codes binary"
    blocks = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_blocks, schema
    )
    materialized, metrics = materialize_with_metrics(
        blocks.withColumn("block", monotonically_increasing_id()),
        bulky=True,
        count=F.count("*"),
    )
    return materialized, metrics["count"]


def _extract_block_ngrams(block: pa.Table, order: int) -> Ngrams:
    vocabulary = unpack_keys(block["vocabulary"]).flatten()
    codes = unpack_array(block["codes"][0].as_py(), np.int32)
    word_counts = pc.list_flatten(block["words"]).to_numpy()
    return _extract_ngrams(
        EncodedWords(vocabulary, codes, lengths_to_offsets(word_counts)), order
    )
