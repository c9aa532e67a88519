"""Near-duplicate detection with SimHash (Charikar, 2002) and a byte-position inverted index.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` bytes. Fingerprints are
indexed by (position, byte). Pairs that share at least that many posting lists become candidates,
and their Hamming distance is then verified.

A global index would have only 2,048 posting lists, so it is partitioned into buckets (the ``cell``
column) of fingerprints that match at a few masked positions. The masks guarantee that every
qualifying pair shares a bucket. Each task returns a spanning forest instead of all matching pairs.

Large near-duplicate groups cause bucket skew. A skewed bucket is first split into disjoint tiles,
which takes linear work and connects most of the group. Pairs within a component are redundant, so
a second pass compares only the fingerprints outside the bucket's largest component against all the
others. No connectivity is lost.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orgdata.llm.batches import (
    EncodedWords,
    to_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    slices_by_weight,
    slice_texts,
)
from orgdata.llm.components import (
    find_connected_components,
    merge_trees,
    forest_to_edges,
)
from orgdata.llm.frames import unwrap_row, wrap_row, deduplicate_rows
from orgdata.operators.joins import inner_join, lookup, semi_join
from orgdata.storage.scratch import materialize, materialize_with_metrics

_SEED = 42
_SHINGLES_PER_BATCH = 500_000
_TILE_SIDE = 256
_ENTRIES_PER_CALL = 4096
_PAIRS_PER_BATCH = 500_000


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long, by strict bitwise majority of its XXH64 shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms one shingle. A null text or one with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        results = [
            _compute_fingerprints(texts[batch], shingle_words)
            for batch in slice_texts(texts)
        ]
        return pa.array(np.concatenate(results))

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. Null
    and empty texts are matched like any other. Duplicate rows are preserved, and a shared id does
    not connect rows. Rows with null ids cannot be referenced and are dropped. Other columns are
    ignored.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    fingerprints = materialize(
        valid_docs.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    members = _find_fingerprint_components(
        fingerprints, col("doc_id").cast("long"), max_distance
    )
    component_ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    components = lookup(members, component_ids, "root")
    return lookup(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum id is kept, with ties broken by text hash and then the other columns.
    Unrelated texts are kept even if they share an id. Rows with null ids are dropped.
    """
    key = struct("doc_id", xxhash64("text").alias("version")).alias("key")
    valid_docs = docs.where(col("doc_id").isNotNull())
    fingerprints = valid_docs.select(
        key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    members = _find_fingerprint_components(fingerprints, col("key"), max_distance)
    canonical_keys = members.groupBy("root").agg(F.min("first").alias("key"))
    deduplicated = deduplicate_rows(valid_docs.select(key, wrap_row()), "key")
    return unwrap_row(deduplicated.join(canonical_keys, "key", "left_semi"))


def link_fingerprints(
    fingerprints: DataFrame, approx_count: int, max_distance: int
) -> DataFrame:
    """Map each linked ``id`` (``high``) to the minimum id in its connected component (``low``).

    Fingerprints are linked within Hamming distance ``max_distance``. The ``fingerprint`` values
    must be distinct. ``approx_count`` estimates their number and is only used to size the buckets.
    """
    masks = _build_bucket_masks(approx_count, 8 - max_distance)
    mask_col = explode(array(*[lit(mask).cast("long") for mask in masks]))
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    entries = fingerprints.select(
        "id", "fingerprint", mask_col.alias("mask")
    ).withColumn("cell", bucket)
    tile_counts = entries.groupBy("cell").agg(
        ceil(count("*") / _TILE_SIDE).alias("parts")
    )
    skewed_buckets, metrics = materialize_with_metrics(
        tile_counts.where("parts > 2"), cells=count("*")
    )

    def find_edges(tiles: DataFrame, num_rows: int) -> DataFrame:
        batch_id = pmod("tile", lit(num_rows // _ENTRIES_PER_CALL + 1))
        grouped = tiles.select("id", "fingerprint", "mask", "tile").groupBy(batch_id)
        return grouped.applyInArrow(
            lambda batch: _link_tiles(batch, max_distance), "high long, low long"
        )

    salt = pmod(xxhash64("cell", "fingerprint"), "parts")
    disjoint_tiles = lookup(entries, skewed_buckets, "cell").withColumn(
        "tile", xxhash64("cell", salt)
    )
    components = find_connected_components(
        find_edges(disjoint_tiles, approx_count * len(masks))
    )
    if not metrics["cells"]:
        return components

    skewed_entries = lookup(
        semi_join(entries, skewed_buckets, "cell"), components.toDF("id", "low"), "id"
    )
    by_component = skewed_entries.select(
        "cell", "fingerprint", "mask", coalesce("low", "id").alias("id")
    )
    tiles, num_rows = _build_candidate_tiles(materialize(by_component))
    return (
        find_connected_components(find_edges(tiles, num_rows).unionByName(components))
        if num_rows
        else components
    )


def _find_fingerprint_components(
    fingerprints: DataFrame, row_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum row key (``first``) and component ``root``.

    Fingerprints are used as graph nodes because ids may not be unique.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("fingerprints must share a byte: max_distance is from 0 to 7")
    distinct, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min(row_key).alias("first")),
        count=count("*"),
    )
    nodes = distinct.selectExpr("fingerprint AS id", "fingerprint")
    components = link_fingerprints(nodes, metrics["count"], max_distance)
    joined = distinct.join(
        components.withColumnRenamed("high", "fingerprint"), "fingerprint", "left"
    )
    return joined.select(
        "fingerprint", "first", coalesce("low", "fingerprint").alias("root")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = EncodedWords.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    doc_indices = lengths_to_parent_indices(shingle_counts)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(doc_indices), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        hashes = _hash_shingles(words, starts[batch], widths[doc_indices[batch]])
        for position, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            byte_counts = np.bincount(
                doc_indices[batch] * 256 + values, minlength=len(texts) * 256
            )
            bit_counts[:, position] += byte_counts.reshape(-1, 256) @ byte_to_bits
    return np.packbits(2 * bit_counts > shingle_counts[:, None, None]).view("<i8")


def _hash_shingles(
    words: EncodedWords, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    shingles = to_list_array(
        words.vocabulary.take(words.codes[concat_ranges(starts, widths)]), widths
    )
    joined = pc.binary_join(shingles, b" ").to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, joined, repeat(_SEED)), "<u8", len(joined)
    )


def _build_bucket_masks(approx_count: int, min_matches: int) -> list[int]:
    """Build signed byte-position bitmasks so any ``min_matches`` positions contain a full mask."""
    width = 2
    while approx_count > _TILE_SIDE // 4 * 256**width:
        width += 1
    # Leave at least one matching byte unmasked so the inverted index can find the pair.
    choices = [
        set(choice) for choice in combinations(range(8), min(width, min_matches - 1))
    ]
    uncovered = [set(matches) for matches in combinations(range(8), min_matches)]
    masks = []
    while uncovered:
        best = max(
            choices, key=lambda choice: sum(choice <= matches for matches in uncovered)
        )
        uncovered = [matches for matches in uncovered if not best <= matches]
        mask_bytes = bytes(255 * (position in best) for position in range(8))
        masks.append(int.from_bytes(mask_bytes, "little", signed=True))
    return masks


def _build_candidate_tiles(entries: DataFrame) -> tuple[DataFrame, int]:
    """Return tiles covering all same-bucket pairs whose ``id`` differs, and the tiles' row count.

    Entries in a bucket's largest component and its remaining entries are hashed into separate
    blocks (the ``strip`` column). Each block of remaining entries forms a tile with every other
    block.
    """
    main_count = F.max("count")
    remaining_count = F.sum("count") - F.max("count")
    component_sizes = entries.groupBy("cell", "id").count()
    buckets = component_sizes.groupBy("cell").agg(
        max_by("id", struct("count", "id")).alias("main_id"),
        main_count.alias("main"),
        remaining_count.alias("strays"),
        ceil(main_count / _TILE_SIDE).alias("main_strips"),
        ceil(remaining_count / _TILE_SIDE).alias("stray_strips"),
    )
    num_rows = expr(
        "sum(main * stray_strips + strays * (stray_strips + main_strips - 1))"
    )
    buckets, metrics = materialize_with_metrics(
        buckets.where("strays > 0"), size=num_rows
    )

    is_main = col("id") == col("main_id")
    entry_hash = xxhash64("fingerprint")
    num_remaining_blocks = col("stray_strips")
    num_main_blocks = col("main_strips")
    main_block = when(is_main, num_remaining_blocks + pmod(entry_hash, num_main_blocks))
    num_candidate_blocks = num_remaining_blocks + when(is_main, 0).otherwise(
        num_main_blocks
    )
    block, other = col("strip"), col("other")
    tiles = (
        inner_join(entries, buckets, "cell")
        .withColumn(
            "strip", main_block.otherwise(pmod(entry_hash, num_remaining_blocks))
        )
        .withColumn("other", explode(sequence(lit(0), num_candidate_blocks - 1)))
        .where(block != other)
        .withColumn(
            "tile", xxhash64("cell", least(block, other), greatest(block, other))
        )
    )
    return tiles, metrics["size"] or 0


def _link_tiles(entries: pa.Table, max_distance: int) -> pa.Table:
    entries = entries.sort_by("tile")
    fingerprints, masks = (
        entries[name].to_numpy().astype("<u8") for name in ("fingerprint", "mask")
    )
    _, starts, sizes = np.unique(
        entries["tile"].to_numpy(), return_index=True, return_counts=True
    )
    ids, nodes = np.unique(entries["id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    for batch in slices_by_weight(sizes * sizes, _PAIRS_PER_BATCH):
        rows = concat_ranges(starts[batch], sizes[batch])
        tiles = lengths_to_parent_indices(sizes[batch])
        left, right = rows[
            _find_matching_pairs(
                tiles, fingerprints[rows], masks[rows], 8 - max_distance
            )
        ]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = merge_trees(roots, nodes[left[is_match]], nodes[right[is_match]])
    return forest_to_edges(ids, roots)


def _find_matching_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, masks: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return a (2, n) array of same-tile row pairs matching in at least ``min_matches`` bytes."""
    is_masked = masks.view(np.uint8).reshape(-1, 8) > 0
    rows, positions = np.nonzero(~is_masked)
    terms = (tiles[rows] * 8 + positions) * 256 + fingerprints.view(np.uint8)[
        rows * 8 + positions
    ]
    order = np.argsort(terms, kind="stable")
    terms, postings = terms[order], rows[order]

    next_indices = np.arange(1, len(terms) + 1)
    num_following = np.searchsorted(terms, terms, side="right") - next_indices
    pair_keys = (
        np.repeat(postings, num_following) * len(tiles)
        + postings[concat_ranges(next_indices, num_following)]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    pairs = np.stack(np.divmod(pairs, len(tiles)))
    return pairs[:, match_counts + is_masked.sum(axis=1)[pairs[0]] >= min_matches]
