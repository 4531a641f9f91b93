"""Exact grouping of near-duplicate documents using a Jaccard similarity join on word shingles.

1. Deduplicate documents with identical shingle sets, using the lowest ``doc_id`` as the representative.
2. Count shingle frequencies across the corpus and apply prefix filtering: with shingles sorted rarest first, two
   similar sets share a shingle in their prefixes. Both go to the bucket keyed by that shingle's ``home``, the first
   document that contains it.
3. Find the links (similar pairs) in each bucket with a T-occurrence search over inverted lists
   (:mod:`flightmart.llm.divide_skip`).
4. Split buckets too large for one task into overlapping tiles, which connects a large near-duplicate cluster in
   linear time. Then compare documents outside the bucket's largest group with all the others, so no link is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.arrays import (
    to_binary_array,
    hash_words,
    mix64,
    sizes_to_offsets,
    expand_ranges,
    to_ragged_bytes,
    find_run_offsets,
    iter_slices,
)
from flightmart.llm.components import connected_components
from flightmart.llm.divide_skip import SimilaritySearch
from flightmart.llm.recurring import (
    PACKED_SCHEMA,
    KeySource,
    estimate_num_cells,
    hash_to_cell,
    pack_records,
    map_recurring_keys,
    unpack_records,
)
from flightmart.llm.tables import (
    with_scratch_cleanup,
    deduplicate_by_id,
    checkpoint_to_scratch,
)
from flightmart.llm.tasks import Columns, map_batches, map_groups

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTES_PER_WORD = 6
_TILE_SHINGLES = 1 << 18
_PACK_BYTES = 1 << 19
_SET_KEYS = ["digest", "n_shingles"]
_MEMBERS_PER_TASK = 1 << 18
_OCCURRENCE_DTYPE = np.dtype([("doc_id", "<i8"), ("key", "<u4")])
_SHINGLE_COUNT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("rarity", "u1"), ("home", "<i8"), ("shingles", "<u4")]
)


class _BucketIndex:
    """Search index of shingle set fingerprints (``sets``), representatives (``leaders``) and bucket ``members``."""

    def __init__(
        self,
        docs: DataFrame,
        percent: int,
        width: int,
        tile_docs: int,
        hot_frequency: int,
    ) -> None:
        if not 0 < percent <= 100 or width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1")
        self._percent, self._width = percent, width
        texts = deduplicate_by_id(docs, "doc_id", "text")
        fingerprint_batch = partial(_fingerprint_sets, width=width)
        self.sets = checkpoint_to_scratch(
            map_batches(
                texts, fingerprint_batch, "doc_id long, n_shingles long, digest binary"
            )
        )
        identical_sets = self.sets.filter("n_shingles > 0").groupBy(*_SET_KEYS)
        self.leaders = checkpoint_to_scratch(
            identical_sets.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        self.members = _build_bucket_members(
            _compute_prefix_buckets(texts, width, hot_frequency),
            self.leaders,
            percent,
            tile_docs,
        )
        self._texts = checkpoint_to_scratch(texts.join(self.members, "doc_id", "semi"))

    def search(
        self,
        tiles: DataFrame,
        find: Callable[[SimilaritySearch, pa.Table], list],
        schema: str,
    ) -> DataFrame:
        """Apply ``find`` to the rows of each ``tile`` and return the resulting integer pairs."""
        width = self._width
        percent = self._percent
        column_names = [field.split()[0] for field in schema.split(",")]

        def search_tiles(tile_batch: pa.Table) -> Iterator[Columns]:
            shingles, offsets = build_shingle_sets(tile_batch["text"], width)
            pairs = []
            for start, end in pairwise(
                find_run_offsets(tile_batch["tile"].to_numpy()).tolist()
            ):
                tile_offsets = offsets[start : end + 1]
                search = SimilaritySearch(
                    shingles[tile_offsets[0] : tile_offsets[-1]],
                    tile_offsets - tile_offsets[0],
                    percent,
                )
                pairs += find(search, tile_batch[start:end])
            yield dict(zip(column_names, np.array(pairs, np.int64).reshape(-1, 2).T))

        return checkpoint_to_scratch(
            map_groups(
                tiles.join(self._texts, "doc_id"),
                "tile",
                search_tiles,
                schema,
                _PACK_BYTES,
            )
        )


@with_scratch_cleanup
def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    tile_docs: int = 256,
    hot_frequency: int = 4096,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (the lowest id in its component) and ``kept``.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct sequences of
    ``width`` words, compared by 64-bit hash; a shorter text forms a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``percent`` percent. Null, empty or blank texts have no shingles and no links.
    Rows with a null id are dropped, duplicate ids keep their maximum text, other columns are ignored, and empty
    input gives an empty result. ``tile_docs`` and ``hot_frequency`` only affect how the work is partitioned.
    """
    return _assign_groups(_BucketIndex(docs, percent, width, tile_docs, hot_frequency))


def _assign_groups(index: _BucketIndex) -> DataFrame:
    find_links = partial(
        index.search, find=_find_spanning_links, schema="left long, right long"
    )
    groups = connected_components(find_links(_build_initial_tiles(index.members)))
    multi_tile_members = index.members.filter("tiles > 1")
    if (
        multi_tile_members.count()
        and (
            missed_links := find_links(
                _build_remaining_tiles(multi_tile_members, groups)
            )
        ).count()
    ):
        groups = connected_components(missed_links.union(groups))

    labels = index.leaders.join(groups, F.col("doc_id") == F.col("node"), "left")
    labels = checkpoint_to_scratch(
        labels.select(*_SET_KEYS, F.coalesce("component", "doc_id").alias("component"))
    )
    component = F.coalesce("component", "doc_id")
    return index.sets.join(labels, _SET_KEYS, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


@with_scratch_cleanup
def count_links(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    tile_docs: int = 256,
    hot_frequency: int = 4096,
) -> DataFrame:
    """Return each ``doc_id`` from :func:`find_near_duplicate_groups` with ``n_links``, its number of direct links.

    Exact duplicates are counted by multiplicity, and pairs are aggregated within each task. Unlike grouping, this
    must compare every pair of distinct texts in a group, so the cost is quadratic in the size of the group.
    """
    return _count_bucket_links(
        _BucketIndex(docs, percent, width, tile_docs, hot_frequency)
    )


@with_scratch_cleanup
def find_groups_with_link_counts(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    tile_docs: int = 256,
    hot_frequency: int = 4096,
) -> DataFrame:
    """Combine the results of :func:`find_near_duplicate_groups` and :func:`count_links`, building the index once."""
    index = _BucketIndex(docs, percent, width, tile_docs, hot_frequency)
    return _assign_groups(index).join(_count_bucket_links(index), "doc_id")


def _count_bucket_links(index: _BucketIndex) -> DataFrame:
    tiles = _build_all_tiles(index.members).join(
        index.leaders.drop(*_SET_KEYS), "doc_id"
    )
    link_counts = (
        index.search(tiles, _count_tile_links, "doc_id long, links long")
        .groupBy("doc_id")
        .sum("links")
    )
    totals = index.leaders.join(link_counts.toDF("doc_id", "links"), "doc_id", "left")
    totals = checkpoint_to_scratch(
        totals.select(
            *_SET_KEYS, (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
        )
    )
    return index.sets.join(totals, _SET_KEYS, "left").select(
        "doc_id", F.zeroifnull("n_links").alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Drop rows whose id is not the lowest in its near-duplicate group, leaving all other rows unchanged."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, percent, width)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order, as a ragged array."""
    data, offsets = to_ragged_bytes(texts)
    word_hashes, offsets = hash_words(
        _LOWERCASE_TABLE.take(data),
        offsets,
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)),
    )
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes, word_counts = (
        np.insert(word_hashes, np.repeat(offsets[1:], padding), 0),
        word_counts + padding,
    )
    n_windows = max(0, len(word_hashes) - width + 1)
    hashes = sum(
        word_hashes[i : i + n_windows] * factor
        for i, factor in enumerate(mix64(np.arange(width)) | 1)
    )
    sizes = np.maximum(word_counts - width + 1, 0)
    shingles = mix64(hashes[expand_ranges(sizes_to_offsets(word_counts)[:-1], sizes)])
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _fingerprint_sets(batch: pa.RecordBatch, width: int) -> Iterator[Columns]:
    """Yield the size and a 128-bit digest of each document's shingle set."""
    for chunk in iter_slices(batch["text"]):
        shingles, offsets = build_shingle_sets(batch["text"][chunk], width)
        hash_sums = [
            np.diff(sizes_to_offsets(hashes.view(np.int64))[offsets])
            for hashes in (shingles, mix64(shingles))
        ]
        digests = to_binary_array(
            np.column_stack(hash_sums).ravel(), 2 * np.arange(len(offsets))
        )
        yield {
            "doc_id": batch["doc_id"][chunk],
            "n_shingles": np.diff(offsets),
            "digest": digests,
        }


def _compute_prefix_buckets(
    texts: DataFrame, width: int, hot_frequency: int
) -> DataFrame:
    """Return the bucket keys (``home``) of each document's shared shingles, with the suffix length (``remaining``).

    The suffix length counts the shingles from the first one with that key onwards. Shingles are sorted by log2
    frequency, then by bucket key. Any fixed order gives exact results; this one puts boilerplate last and keeps
    shingles from the same source together, so each document falls into few buckets.
    """
    n_cells = estimate_num_cells(texts, _BYTES_PER_WORD)

    def extract_shingles(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_slices(batch["text"]):
            shingles, offsets = build_shingle_sets(batch["text"][chunk], width)
            records = np.empty(len(shingles), _OCCURRENCE_DTYPE)
            records["doc_id"] = np.repeat(
                batch["doc_id"][chunk].to_numpy(), np.diff(offsets)
            )
            yield shingles, records

    def count_shingles(
        records: np.ndarray, frequencies: np.ndarray, bucket_keys: np.ndarray
    ) -> Columns:
        counts = np.ones(len(records), _SHINGLE_COUNT_DTYPE)
        counts["doc_id"], counts["rarity"], counts["home"] = (
            records["doc_id"],
            np.log2(frequencies - 1),
            bucket_keys,
        )
        counts = _sum_shingle_counts(counts)
        return pack_records(hash_to_cell(mix64(counts["doc_id"]), n_cells), counts)

    def compute_suffix_lengths(cell: pa.Table) -> Iterator[Columns]:
        counts = _sum_shingle_counts(unpack_records(cell, _SHINGLE_COUNT_DTYPE))
        prefix_sums = sizes_to_offsets(counts["shingles"])
        doc_offsets = find_run_offsets(counts["doc_id"])
        remaining = (
            np.repeat(prefix_sums[doc_offsets[1:]], np.diff(doc_offsets))
            - prefix_sums[:-1]
        )
        yield {
            "doc_id": counts["doc_id"],
            "home": counts["home"],
            "remaining": remaining,
        }

    source = KeySource(
        _OCCURRENCE_DTYPE, extract_shingles, place=lambda records: records["doc_id"]
    )
    partial_counts = map_recurring_keys(
        texts, source, count_shingles, PACKED_SCHEMA, n_cells, hot_frequency
    )
    return map_groups(
        partial_counts,
        "cell",
        compute_suffix_lengths,
        "doc_id long, home long, remaining long",
    )


def _sum_shingle_counts(counts: np.ndarray) -> np.ndarray:
    """Sum shingle counts by ``doc_id``, ``rarity`` and ``home``, sorted by those keys."""
    counts = counts.take(
        np.lexsort([counts["home"], counts["rarity"], counts["doc_id"]])
    )
    group_starts = find_run_offsets(counts["doc_id"], counts["rarity"], counts["home"])[
        :-1
    ]
    totals = counts.take(group_starts)
    totals["shingles"] = np.add.reduceat(counts["shingles"], group_starts)
    return totals


def _build_bucket_members(
    prefix_buckets: DataFrame, representatives: DataFrame, percent: int, tile_docs: int
) -> DataFrame:
    """Return each bucket's documents with their ``load`` (fraction of a tile) and the bucket's ``tiles`` and ``hub``.

    The hub is the document with the lowest fraction of rare shingles, so it is likely the original of the others.
    """
    load = F.least(
        F.lit(0.5),
        F.greatest(F.col("n_shingles") / _TILE_SHINGLES, F.lit(1 / tile_docs)),
    )
    members = checkpoint_to_scratch(
        prefix_buckets.join(representatives, "doc_id")
        .filter(100 * F.col("remaining") >= percent * F.col("n_shingles"))
        .groupBy("doc_id", "home", load.alias("load"))
        .agg(F.max(F.col("remaining") / F.col("n_shingles")).alias("common"))
    )
    buckets = members.groupBy("home").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("load")).alias("tiles"),
        F.max_by("doc_id", "common").alias("hub"),
    )
    n_partitions = _estimate_num_partitions(members)
    buckets = checkpoint_to_scratch(buckets.filter("size > 1").coalesce(n_partitions))
    return checkpoint_to_scratch(
        members.join(buckets, "home").drop("size", "common").coalesce(n_partitions)
    )


def _estimate_num_partitions(members: DataFrame) -> int:
    """Estimate a partition count from the row count, as the session default is sized for much wider text rows."""
    return members.count() // _MEMBERS_PER_TASK + 1


def _salted_bucket(n_buckets: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), n_buckets)


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each small bucket one tile. Hash-partition large buckets twice, replicating the hub to every tile."""
    n_tiles = F.col("tiles")
    tile_numbers = (
        F.when(n_tiles == 1, F.array(n_tiles))
        .when(F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), 2 * n_tiles - 1))
        .otherwise(
            F.array(_salted_bucket(n_tiles, 1), n_tiles + _salted_bucket(n_tiles, 2))
        )
    )
    return members.withColumn("number", F.explode(tile_numbers)).select(
        "doc_id", F.xxhash64("home", "number").alias("tile")
    )


def _build_remaining_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each block outside a bucket's largest group with every other block. That group is already connected."""
    n_partitions = _estimate_num_partitions(members)
    labelled = members.join(groups, F.col("doc_id") == F.col("node"), "left").coalesce(
        n_partitions
    )
    labelled = checkpoint_to_scratch(
        labelled.select(
            "doc_id", "home", "load", F.coalesce("component", "doc_id").alias("group")
        )
    )
    group_loads = labelled.groupBy("home", "group").agg(F.sum("load").alias("load"))
    block_counts = group_loads.groupBy("home").agg(
        F.max_by("group", "load").alias("largest"),
        F.ceil(2 * F.max("load")).alias("inner"),
        F.ceil(2 * (F.sum("load") - F.max("load"))).alias("outer"),
    )
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    in_largest_group = F.col("group") == F.col("largest")
    return (
        labelled.join(
            checkpoint_to_scratch(
                block_counts.filter(n_outer > 0).coalesce(n_partitions)
            ),
            "home",
        )
        .withColumn(
            "block",
            F.when(in_largest_group, n_outer + _salted_bucket(n_inner, 3)).otherwise(
                _salted_bucket(n_outer, 3)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest_group, n_outer).otherwise(n_outer + n_inner) - 1,
                )
            ),
        )
        .filter("block != other")
        .select("doc_id", _block_pair_tile_id())
    )


def _build_all_tiles(members: DataFrame) -> DataFrame:
    """Pair all blocks in each bucket, including self-pairs. ``earlier`` lists each document's preceding buckets."""
    n_blocks = 2 * F.col("tiles") - 1
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("home")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        members.withColumns(
            {
                "block": _salted_bucket(n_blocks, 4),
                "earlier": F.collect_list("home").over(preceding_window),
            }
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select("doc_id", "block", "other", "earlier", _block_pair_tile_id())
    )


def _block_pair_tile_id() -> Column:
    return F.xxhash64(
        "home", F.least("block", "other"), F.greatest("block", "other")
    ).alias("tile")


def _find_spanning_links(
    search: SimilaritySearch, tile: pa.Table
) -> list[tuple[int, int]]:
    doc_ids = tile["doc_id"].to_pylist()
    return [(doc_ids[left], doc_ids[right]) for left, right in search.spanning_links()]


def _count_tile_links(
    search: SimilaritySearch, tile: pa.Table
) -> list[tuple[int, int]]:
    """Count links per document. Each pair counts once: in its first shared bucket, in the tile for its two blocks."""
    doc_ids, blocks, other_blocks, copies = (
        tile[name].to_numpy() for name in ("doc_id", "block", "other", "copies")
    )
    earlier_buckets = list(map(set, tile["earlier"].to_pylist()))
    link_counts = np.zeros(len(doc_ids), np.int64)
    for query, query_buckets in enumerate(earlier_buckets):
        is_candidate = (
            (doc_ids > doc_ids[query])
            & (blocks == other_blocks[query])
            & list(map(query_buckets.isdisjoint, earlier_buckets))
        )
        matches = search.partners(query, is_candidate)
        link_counts[matches] += copies[query]
        link_counts[query] += copies[matches].sum()
    return list(zip(doc_ids[link_counts > 0], link_counts[link_counts > 0]))
