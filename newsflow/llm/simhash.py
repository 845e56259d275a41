"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Each hash table keys a fingerprint on about half of its bits. Any `max_distance` bit positions are
all excluded by at least one mask, so there are no false negatives. Only distinct fingerprints are
indexed. An oversized bucket is not compared pairwise but split recursively on the bits outside its
key. Each round halves the number of free bits, which bounds the size of every bucket.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    lit,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from newsflow.functions.values import ColumnOrName, constant
from newsflow.llm.texts import map_texts, text_digest, sanitize_text
from newsflow.operators.components import connected_components, union_sets
from newsflow.operators.joins import prepare_lookup_table
from newsflow.operators.ranking import first_per_group
from newsflow.workspace import IntermediateStore

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_LIMIT = 1024

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's 64-bit SimHash: the bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased, and every occurrence of a shingle is
    counted. A text with fewer than `shingle_words` words forms a single shingle. A null text, or
    one without words, hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        hash_bytes = b"".join(
            _simhash(data.lower().split(), shingle_words) for data in raw_texts
        )
        return pa.array(np.frombuffer(hash_bytes, "<i8"))

    return map_texts(text, lambda: compute_fingerprints, "bigint")


def build_covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Build a covering family of signed 64-bit masks that all include `fixed_mask`.

    Any `max_distance` free bits are all excluded by at least one mask. Each free bit is assigned a
    binary vector of length `max_distance + 1`, and belongs to the mask of every non-zero vector
    with which it has an odd inner product. For any `max_distance` vectors, some non-zero vector is
    orthogonal to all of them. Odd-weight vectors are assigned first, as they balance masks best.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    codes = sorted(
        vectors, key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count())
    )
    free_bits = [
        bit
        for bit in (*(1 << i for i in range(63)), -(1 << 63))
        if not bit & fixed_mask
    ]
    bit_codes = [(bit, codes[i % len(codes)]) for i, bit in enumerate(free_bits)]
    masks = {
        sum(bit for bit, code in bit_codes if (code & v).bit_count() % 2)
        for v in vectors
    }
    return sorted(fixed_mask | mask for mask in masks)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return the connected `component` of each `fingerprint` that has a near neighbour.

    Neighbours are within a Hamming distance of `max_distance`. `bucket_limit` only controls how
    many fingerprints are compared at once and does not affect the result.
    """
    store = IntermediateStore()
    distinct, _ = store.save(fingerprints.select("fingerprint").dropna().distinct())
    pending, fixed_masks, final_entries = (
        distinct.withColumn("mask", lit(0).cast("bigint")),
        [0],
        [],
    )
    while fixed_masks:
        covers = [
            build_covering_masks(max_distance, fixed_mask) for fixed_mask in fixed_masks
        ]
        mask_index = array_position(
            constant(fixed_masks, "array<bigint>"), col("mask")
        ).cast("int")
        refined_mask = explode(
            element_at(constant(covers, "array<array<bigint>>"), mask_index)
        )
        key = col("fingerprint").bitwiseAND(col("mask"))
        entries = pending.select("fingerprint", refined_mask.alias("mask")).withColumn(
            "key", key
        )
        # Buckets with at most `max_distance` free bits can't be split, and don't need to be.
        is_oversized = col("count") > max(bucket_limit, 2**max_distance)
        oversized = prepare_lookup_table(
            entries.groupBy("mask", "key").count().filter(is_oversized)
        )
        final_entries.append(entries.join(oversized, ["mask", "key"], "left_anti"))
        pending = entries.join(oversized, ["mask", "key"], "left_semi")
        fixed_masks = oversized.agg(collect_set("mask")).first()[0]

    buckets = (
        reduce(DataFrame.union, final_entries)
        .repartition("mask", "key")
        .groupBy("mask", "key")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )
    edges = buckets.mapInArrow(
        partial(_find_spanning_edges, max_distance), "a bigint, b bigint"
    )
    components = connected_components(edges)
    store.keep_only()
    return components.withColumnRenamed("node", "fingerprint")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's minimum id).

    Texts without words share fingerprint 0 and are grouped normally. Duplicate rows are preserved.
    The minimum ignores nulls, so `component_id` is null only if every id in the group is null.
    """
    store = IntermediateStore()
    members = _with_components(
        documents, ["doc_id"], shingle_words, max_distance, store
    )
    min_ids, _ = store.save(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(min_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the full row with the lowest `doc_id`.

    Null ids sort last, and ties are broken by a digest of the text. Null and empty texts form one
    group, and identical rows are deduplicated. Groups are computed on keys only, so as long as the
    duplicate keys are small enough to broadcast, non-duplicate texts are not shuffled.
    """
    store = IntermediateStore()
    key = text_digest(concat_ws(":", sanitize_text("doc_id"), "text")).alias("key")
    members = _with_components(
        documents, ["doc_id", key], shingle_words, max_distance, store
    )
    first_key = F.min(struct(col("doc_id").isNull(), "doc_id", "key"))["key"].alias(
        "first"
    )
    group_stats = members.groupBy("component").agg(first_key, count("*").alias("rows"))
    groups, _ = store.save(group_stats.filter("rows > 1"))
    duplicate_keys = prepare_lookup_table(
        members.join(groups, "component", "left_semi").select("key").distinct()
    )
    canonical_keys = prepare_lookup_table(groups.select(col("first").alias("key")))
    store.keep_only()

    keyed_docs = documents.select(key, struct("*").alias("row"))
    canonical_docs = first_per_group(
        keyed_docs.join(canonical_keys, "key", "left_semi"), ["key"], ["key"]
    )
    return (
        keyed_docs.join(duplicate_keys, "key", "left_anti")
        .union(canonical_docs)
        .select("row.*")
    )


def _with_components(
    documents: DataFrame,
    columns: list[ColumnOrName],
    shingle_words: int,
    max_distance: int,
    store: IntermediateStore,
) -> DataFrame:
    """Add `fingerprint` and `component`, materialised so Spark can split skewed join partitions."""
    hashed = documents.select(
        *columns, fingerprint("text", shingle_words).alias("fingerprint")
    )
    hashed, _ = store.save(hashed)
    clustered = hashed.join(
        cluster_fingerprints(hashed, max_distance), "fingerprint", "left"
    )
    return store.finish(
        clustered.withColumn("component", coalesce("component", "fingerprint"))
    )


def _simhash(words: list[bytes], shingle_words: int) -> bytes:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest per bucket that connects the same components as its close pairs."""
    for batch in batches:
        values = batch["members"].flatten().to_numpy()
        bits = values.view(np.uint64)
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(bucket_sizes.cumsum(), bucket_sizes)
        roots = np.arange(len(values))
        left = np.arange(len(values))
        offset = 1
        while len(left := left[left + offset < bucket_ends[left]]):
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            roots = union_sets(roots, matches, matches + offset)
            offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        yield pa.record_batch({"a": values[non_roots], "b": values[roots[non_roots]]})
