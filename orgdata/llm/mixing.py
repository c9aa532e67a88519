"""Mixing sources to target weights, in blocks of equal length and with built-in functions only.

1. Each source's documents are laid end to end and cut into blocks of ``block_words`` words.
2. Every slot of every output shard draws a source, with a chance in proportion to its target.
3. A source's n-th draw goes through a pseudorandom permutation of its block indexes, a fresh one
   for each pass, so no block is repeated before all have been used.
4. Slots and blocks are joined by source and index. A source's last draw is cut to its target.

The draws share out one ticket per slot, so the shards' source counts are multinomial given that
the whole mix meets its targets. Independent draws would miss the targets of small sources and
overrun the limit on passes. Only ids and sizes are shuffled until texts are asked for, and no task
sees all sources, so each may be as small as one web site.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    forall,
    get,
    inline,
    isnull,
    least,
    lit,
    log2,
    min_by,
    pmod,
    regexp_extract_all,
    row_number,
    rtrim,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from orgdata.functions.rules import holds
from orgdata.llm.frames import (
    WHITE_SPACE,
    WORD_PATTERN,
    add_running_total,
    get_shuffle_partitions,
    unwrap_row,
    wrap_row,
    deduplicate_rows,
    word_count,
)
from orgdata.operators.joins import lookup, disable_broadcast
from orgdata.operators.ordering import OrderedGroups
from orgdata.storage.scratch import materialize, materialize_with_metrics

_DRAWS_PER_BUCKET = 4096
_WEIGHT_BITS = 62
_DOCUMENT_KEYS = ["doc_id", "version"]


@dataclass(frozen=True)
class Mixture:
    """A planned mix.

    ``sources`` has each source's ``weight``, ``source_size`` and ``target``, in words. ``spans``
    says what fills each ``slot`` of each ``shard``: ``length`` words from word ``start`` of a
    document, in pass ``epoch`` over its source.
    """

    docs: DataFrame
    sources: DataFrame
    spans: DataFrame
    placed: DataFrame

    def usage(self) -> DataFrame:
        """Per input row, its ``size`` and the words ``taken`` from it, repeats counted.

        ``first_shard`` and ``first_slot`` say where the mix first has some of them.
        """
        row = ["source_number", "offset", "size"]
        taken = self.spans.groupBy(*row).agg(
            F.sum("length").alias("taken"),
            F.min("shard").alias("first_shard"),
            min_by("slot", shiftleft("shard", 32) + col("slot")).alias("first_slot"),
        )
        rows = lookup(
            self.placed.join(taken, row, "left"), self.sources, "source_number"
        )
        figures = ["doc_id", "size", "source_size", "target", "taken"]
        return rows.fillna({"taken": 0}).select(
            *figures, "source", "first_shard", "first_slot"
        )

    def blocks(self) -> DataFrame:
        """The mix as ``shard``, ``slot``, ``source`` and ``text``: passages joined by spaces."""
        parts = self._cut(col("spans")).select("row.source", inline("parts"))
        in_order = array_sort(collect_list(struct("offset", "text")))
        text = array_join(in_order["text"], " ")
        return parts.groupBy("shard", "slot", "source").agg(text.alias("text"))

    def documents(self) -> DataFrame:
        """The mix as input rows: one for each unbroken passage that a pass takes from a document.

        So every text stands just so in its original, and is all of it where the pass takes all.
        """
        passages = self._cut(_merge_contiguous_spans(col("spans"))).select(
            "row", explode("parts.text")
        )
        return unwrap_row(passages, text=col("col"))

    def _cut(self, parts: Column) -> DataFrame:
        """Each used document's ``row``, shuffled once, with the ``text`` of each of the ``parts``.

        Those are made from the document's ``spans``, which are in order.
        """
        span = struct("epoch", "start", "length", "offset", "shard", "slot")
        wanted = self.spans.groupBy(
            struct(*_DOCUMENT_KEYS).alias("key"), "offset", "size"
        ).agg(array_sort(collect_list(span)).alias("spans"))
        wanted = wanted.select("key", "size", parts.alias("parts"))
        rows = self.docs.select(struct("doc_id", _version()).alias("key"), wrap_row())

        def is_whole(part: Column) -> Column:
            return part["length"] == col("size")

        def with_text(part: Column) -> Column:
            chosen = F.slice(
                "words", (part["start"] + 1).cast("int"), part["length"].cast("int")
            )
            passage = rtrim(array_join(chosen, ""), lit(WHITE_SPACE))
            text = when(is_whole(part), col("row.text")).otherwise(passage)
            return part.withField("text", text)

        # Each word keeps the white space after it. As the output of a generator the words are found
        # once per text, not once per part.
        spaced = regexp_extract_all(
            "row.text", lit(f"{WORD_PATTERN}[{WHITE_SPACE}]*"), 0
        )
        all_words = explode(array(when(~forall("parts", is_whole), spaced)))
        split = (
            deduplicate_rows(rows, "key")
            .join(wanted, "key")
            .withColumn("words", all_words)
        )
        return split.select("row", transform("parts", with_text).alias("parts"))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources, by code point and with null last, the weights of ``cycle`` in turn."""
    sources = docs.select("source").distinct()
    ranked = _add_prefix_sums(sources, [isnull("source"), "source"], turn=lit(1))
    turn = (col("turn") % len(cycle)).cast("int")
    weight = get(lit([float(weight) for weight in cycle]), turn)
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_passes: int = 3,
    block_words: int = 128,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``budget`` times the corpus's words by ``weights`` (``source``, ``weight``).

    No source is read more than ``max_passes`` times; what it cannot supply is shared among the
    others by weight. Each source gives its target to within half a word, however small it is. The
    same rows and seed give the same mix, however they are partitioned.

    Null is a source like any other. Nothing is taken from null or empty texts, or from a source
    without a positive weight. Each row is a document of its own, even with a repeated or null id.
    """
    size = word_count("text").alias("size")
    sized = materialize(docs.select("doc_id", _version(), "source", size))
    sources, measured = materialize_with_metrics(
        _add_quotas(_allocate_targets(sized, weights, budget, max_passes), block_words),
        slots=F.sum("quota"),
    )
    numbered = lookup(
        sized, sources.select("source", "source_number"), "source", null_safe=True
    )
    in_source = add_running_total(
        numbered, ["source_number"], _DOCUMENT_KEYS, col("size"), "offset"
    )
    placed = materialize(in_source.drop("source"))
    counts = _count_draws(sources, measured["slots"] or 0, shard_blocks, seed)
    slots = disable_broadcast(_assign_blocks_to_slots(counts, block_words, seed))
    spans = slots.join(
        _split_into_blocks(placed, block_words), ["source_number", "block"]
    )
    room = expr(f"block * {block_words} + words_left - offset - start")
    spans = spans.withColumn("length", least("length", room)).where("length > 0")
    return Mixture(docs, sources, spans.drop("words_left"), placed)


def permute(index: Column, size: Column, key: Column) -> Column:
    """A pseudorandom bijection on 0 to ``size - 1``, a different one for each ``key``.

    It is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which fits any size.
    """

    def swap_or_not(place: Column, step: Column) -> Column:
        pivot = shiftrightunsigned(xxhash64(key, step), 1)
        partner = pmod(pivot - place, size)
        swaps = xxhash64(key, step, F.greatest(place, partner)) < 0
        return when(swaps, partner).otherwise(place)

    steps = sequence(lit(1), ceil(log2(size)).cast("int") + 8)
    return aggregate(steps, index.cast("long"), swap_or_not)


def _merge_contiguous_spans(spans: Column) -> Column:
    """The ``start`` and ``length`` of each run of spans that follow on one another in one pass."""

    def breaks(before: Column, after: Column) -> Column:
        follows = before["start"] + before["length"] == after["start"]
        return ~holds(follows & (before["epoch"] == after["epoch"]))

    def run(first: Column, last: Column) -> Column:
        length = last["start"] + last["length"] - first["start"]
        return struct(first["start"].alias("start"), length.alias("length"))

    firsts = F.filter(spans, lambda span, at: breaks(get(spans, at - 1), span))
    lasts = F.filter(spans, lambda span, at: breaks(span, get(spans, at + 1)))
    return zip_with(firsts, lasts, run)


def _version() -> Column:
    """Tells apart rows that have the same id."""
    return xxhash64(isnull("text"), "text", "source").alias("version")


def _add_prefix_sums(
    rows: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add the sum of each of the ``amounts`` over all earlier rows, slice by slice."""
    everyone = OrderedGroups.of(
        rows.withColumn("everyone", lit(0)), ["everyone"], order
    )
    return everyone.scan(total_before=amounts).rows.drop("everyone")


def _allocate_targets(
    sized: DataFrame, weights: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Water-filling on one row per source.

    Sources run dry in the order of their capacity per unit of weight. Supposing that all before a
    given one do gives a share per unit of weight for the rest; the true share is the greatest.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    summed = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = lookup(sizes, summed, "source", null_safe=True).withColumns(
        {
            "weight": F.greatest("weight", lit(0.0)),
            "capacity": col("source_size") * max_passes,
        }
    )
    sources, whole = materialize_with_metrics(
        sources, count=count("*"), size=F.sum("source_size"), heaviest=F.max("weight")
    )
    # Weights are added up as whole units, whose sums do not depend on where the slices are cut.
    unit = math.ldexp(1, math.frexp(whole["heaviest"] or 1)[1] - _WEIGHT_BITS)
    units = ceil(col("weight") / unit).cast("decimal(19, 0)")
    last_dry_first = [-try_divide("capacity", "weight"), "source"]
    ranked = _add_prefix_sums(
        sources,
        last_dry_first,
        later=lit(1),
        later_units=units,
        later_capacity=col("capacity"),
    )
    size = whole["size"] or 0
    dry = size * max_passes - col("later_capacity") - col("capacity")
    weight_left = (col("later_units") + units).cast("double") * unit
    share = try_divide(budget * size - dry, weight_left)
    ranked, greatest = materialize_with_metrics(ranked, share=F.max(share))
    return ranked.select(
        "source",
        "weight",
        "source_size",
        least("capacity", col("weight") * (greatest["share"] or 0.0)).alias("target"),
        (whole["count"] - col("later")).cast("int").alias("source_number"),
    )


def _add_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's whole ``words``, ``blocks``, ``quota`` of slots and first ticket."""
    passes, rest = (expr(f"words {op} greatest(source_size, 1)") for op in ("DIV", "%"))
    quotas = (
        targets.withColumn("words", F.round("target").cast("long"))
        .withColumn("blocks", ceil(col("source_size") / block_words))
        .withColumn("quota", passes * col("blocks") + ceil(rest / block_words))
    )
    return _add_prefix_sums(quotas, ["source_number"], first_ticket=col("quota"))


def _count_draws(
    sources: DataFrame, slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """How many slots of each shard drew each source. A source owns a run of ``quota`` tickets."""
    tickets = sources.sparkSession.range(
        0, slots, 1, get_shuffle_partitions(sources)
    ).select(
        expr(f"id DIV {shard_blocks}").alias("shard"),
        explode(array(permute(col("id"), lit(slots), lit(seed)))).alias("ticket"),
    )
    # Runs are listed under each cell of tickets that they touch, which makes this an equi-join.
    cells = expr(
        f"sequence(first_ticket DIV {_DRAWS_PER_BUCKET},"
        f" (first_ticket + quota - 1) DIV {_DRAWS_PER_BUCKET})"
    )
    runs = sources.where("quota > 0").withColumn("cell", explode(cells))
    return (
        tickets.withColumn("cell", expr(f"ticket DIV {_DRAWS_PER_BUCKET}"))
        .join(disable_broadcast(runs), "cell")
        .where("ticket >= first_ticket AND ticket < first_ticket + quota")
        .groupBy("shard", "source_number", "source_size", "blocks", "words")
        .count()
    )


def _assign_blocks_to_slots(
    counts: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """The ``block`` of every slot, and the ``words_left`` of its source's target before it.

    A source's short last block ends each pass, so all earlier draws of a pass are whole blocks.
    """
    so_far = F.sum("count").over(Window.partitionBy("source_number").orderBy("shard"))
    draws = (
        counts.withColumn("so_far", so_far)
        .repartition(get_shuffle_partitions(counts), "shard")
        .withColumn("draw", explode(expr("sequence(so_far - count, so_far - 1)")))
        .withColumns({"epoch": expr("draw DIV blocks"), "turn": expr("draw % blocks")})
    )
    turn = col("turn")
    full_blocks = expr(f"source_size DIV {block_words}")
    key = xxhash64(lit(seed), "source_number", "epoch")
    block = when(turn < full_blocks, permute(turn, full_blocks, col("key"))).otherwise(
        turn
    )
    interleaved = Window.partitionBy("shard").orderBy(
        xxhash64("key", "turn"), "source_number"
    )
    return draws.withColumn("key", key).select(
        "shard",
        (row_number().over(interleaved) - 1).alias("slot"),
        "source_number",
        "epoch",
        expr(f"words - epoch * source_size - turn * {block_words} AS words_left"),
        explode(array(block)).alias("block"),
    )


def _split_into_blocks(placed: DataFrame, block_words: int) -> DataFrame:
    """The part of each document that lies in each block of its source."""
    touched = expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    border = col("block") * block_words - col("offset")
    start = F.greatest(border, lit(0))
    end = least(border + block_words, "size")
    parts = placed.where("size > 0").withColumn("block", explode(touched))
    return parts.withColumns({"start": start, "length": end - start})
