"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

Based on Anh and Moffat (2006), extended to signed weights. Vectors are hash-partitioned into
shards. Within a shard, each dimension's posting list is split into segments of equal quantised
value. A query reads the segments of all its dimensions in descending order of absolute impact, and
terminates early once the bounds on unread impacts and quantisation error leave few top-k
candidates. Those candidates are rescored exactly.

The stored index is scanned but never shuffled: queries are sent to it in blocks of bounded size.
Each task carries every query's top hits across shards, so later shards are pruned sooner.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    pmod,
    size,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from newsflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from newsflow.llm.texts import map_batches
from newsflow.operators.ranking import top_n_per_group
from newsflow.workspace import IntermediateStore, materialize_as_table

SHARD_VECTORS = 8192
BLOCK_QUERIES = 32768
# Limits a query block to about 16 MB, so high-dimensional vectors get fewer queries per block.
BLOCK_COMPONENTS = 2**21

_INDEX_SCHEMA = (
    "shard bigint, vec_ids array<bigint>, components array<bigint>, step double,"
    " dimensions array<int>, levels array<int>, sizes array<int>, postings array<int>"
)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_MAX_IMPACT_LEVEL = 63
# Number of early-termination checks while reading a query's postings.
_PROOFS = 8
# Stop reading postings once at most this fraction of a shard remains to be rescored.
_RESCORED_SHARE = 1 / 16
_INT64_INFO = np.iinfo(np.int64)


class Hits(NamedTuple):
    """The ids and exact scores of a query's top vectors, in descending score order."""

    vec_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantised to a `vector` of floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = embeddings.where(is_finite & col("vec_id").isNotNull())
    by_id = valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.min(vector).alias("vector"))


def build_index(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Index `quantize_embeddings` output as one row per shard of about `shard_vectors` vectors."""
    num_shards = 1 + vectors.count() // shard_vectors
    sharded_df = vectors.select(
        pmod(xxhash64("vec_id"), num_shards).alias("shard"), "vec_id", "vector"
    )
    return materialize_as_table(
        sharded_df.groupBy("shard").applyInArrow(build_shard_index, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return up to `k` vectors with the highest inner product for each query.

    `queries` is the output of `quantize_embeddings`. The result has columns `query_id`, `rank`
    (1-based), `vec_id` and `score`. Ties go to the smaller `vec_id`, and a query never matches its
    own id. Shorter vectors are zero-padded, and scores are clamped to the int64 range. The result
    is empty if there are no queries or no indexed vectors.
    """
    store = IntermediateStore()
    metrics = {"count": count("*"), "components": zeroifnull(F.sum(size("vector")))}
    queries, stats = store.save(queries.select("vec_id", "vector"), **metrics)
    num_blocks = 1 + max(
        stats["count"] // block_queries, stats["components"] // BLOCK_COMPONENTS
    )

    results = []
    for block in range(num_blocks):
        query_block = queries.where(
            pmod(xxhash64("vec_id"), num_blocks) == block
        ).toArrow()
        hits_df = map_batches(
            index,
            partial(_search_shards, query_block, k),
            from_arrow_schema(_HITS_SCHEMA),
        )
        top_k_df = top_n_per_group(
            hits_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        results.append(
            store.save(top_k_df.select("query_id", "rank", "vec_id", "score"))[0]
        )
    return store.finish(reduce(DataFrame.union, results))


def build_shard_index(rows: pa.Table) -> pa.Table:
    """Build the index row for one shard. Components quantised to level 0 get no posting."""
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )

    step = max(np.abs(matrix.astype(float)).max(initial=0) / _MAX_IMPACT_LEVEL, 1.0)
    levels = np.rint(matrix.T / step).astype(np.int32)
    dimensions, row_indices = np.nonzero(levels)
    segment_keys = (
        dimensions * (2 * _MAX_IMPACT_LEVEL + 1)
        + levels[dimensions, row_indices]
        + _MAX_IMPACT_LEVEL
    )
    unique_keys, sizes = np.unique(segment_keys, return_counts=True)
    segment_dimensions, segment_levels = np.divmod(
        unique_keys, 2 * _MAX_IMPACT_LEVEL + 1
    )
    shard = {
        "shard": rows["shard"][0].as_py(),
        "vec_ids": rows["vec_id"].to_numpy(),
        "components": matrix.ravel(),
        "step": step,
        "dimensions": segment_dimensions.astype(np.int32),
        "levels": segment_levels.astype(np.int32) - _MAX_IMPACT_LEVEL,
        "sizes": sizes.astype(np.int32),
        "postings": row_indices[segment_keys.argsort(kind="stable")].astype(np.int32),
    }
    return pa.Table.from_pylist([shard])


class Shard:
    """A searchable in-memory shard, loaded from one index row."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        (
            self.vec_ids,
            components,
            self._dimensions,
            levels,
            self._sizes,
            self._postings,
        ) = (
            row[name][0].values.to_numpy()
            for name in (
                "vec_ids",
                "components",
                "dimensions",
                "levels",
                "sizes",
                "postings",
            )
        )
        self._step = row["step"][0].as_py()
        self._matrix = components.reshape(
            len(self.vec_ids), len(components) // len(self.vec_ids)
        )
        self._values = levels * self._step
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._first_of_dimension = np.flatnonzero(np.diff(self._dimensions, prepend=-1))

    def best(
        self, query_id: int, vector: np.ndarray, k: int, prior_hits: Hits = Hits()
    ) -> Hits:
        """Return the query's top `k` among this shard and the `prior_hits` from other shards."""
        query = np.zeros(self._matrix.shape[1], np.int64)
        query[: len(vector)] = vector[: len(query)]
        min_score = (
            prior_hits.scores[-1] if len(prior_hits.scores) == k else _INT64_INFO.min
        )
        candidates, _ = self.possible_members(
            query, self.vec_ids != query_id, k, min_score
        )
        ids = np.concatenate([prior_hits.vec_ids, self.vec_ids[candidates]])
        scores = np.concatenate([prior_hits.scores, self._exact(query, candidates)])
        top_k = np.lexsort([ids, ~scores])[:k]
        return Hits(ids[top_k], scores[top_k])

    def possible_members(
        self,
        query: np.ndarray,
        is_eligible: np.ndarray,
        k: int,
        at_least: int = _INT64_INFO.min,
    ) -> tuple[np.ndarray, int]:
        """Return candidate row indices and the number of postings read.

        The candidates are guaranteed to include the top `k` and all ties, except that rows that
        cannot reach the score `at_least` may be pruned.
        """
        candidates = np.flatnonzero(is_eligible)
        postings_read = 0
        weights = query.astype(float)
        # Allow just over half a quantisation step per component to also cover floating-point error.
        error_bound = np.abs(weights).sum() * self._step * 0.5001
        unread_impacts = weights[self._dimensions] * self._values
        order = np.argsort(-np.abs(unread_impacts))[: np.count_nonzero(unread_impacts)]
        offsets = lengths_to_offsets(self._sizes[order])
        split_points = offsets.searchsorted(
            offsets[-1] * np.arange(1, _PROOFS) / _PROOFS
        )

        partial_scores = np.where(is_eligible, 0.0, -np.inf)
        for segments in np.split(order, split_points):
            if len(candidates) <= max(k, _RESCORED_SHARE * len(partial_scores)):
                break
            sizes = self._sizes[segments]
            postings = self._postings.take(concat_ranges(self._starts[segments], sizes))
            partial_scores += np.bincount(
                postings, unread_impacts[segments].repeat(sizes), len(partial_scores)
            )
            unread_impacts[segments] = 0
            postings_read += len(postings)

            # A vector has one posting per dimension, so the largest unread impact bounds its gain.
            max_gain = (
                np.maximum.reduceat(unread_impacts, self._first_of_dimension)
                .clip(min=0)
                .sum()
            )
            threshold = self._exact(
                query, np.argpartition(partial_scores, -k)[-k:]
            ).min()
            upper_bounds = np.maximum(
                partial_scores + (max_gain + error_bound), _INT64_INFO.min
            )
            candidates = np.flatnonzero(
                is_eligible & (upper_bounds >= max(threshold, at_least))
            )
        return candidates, postings_read

    def _exact(self, query: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        if (
            np.abs(query.astype(float)).sum() * self._step * (_MAX_IMPACT_LEVEL + 1)
            < _INT64_INFO.max
        ):
            return self._matrix[row_indices] @ query
        unclamped_scores = self._matrix[row_indices].astype(object) @ query.astype(
            object
        )
        return unclamped_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _search_shards(
    queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` hits across all shards in one partition."""
    query_ids = queries["vec_id"].to_numpy()
    vectors = [vector.values.to_numpy() for vector in queries["vector"]]
    top_hits = [Hits()] * len(vectors)
    for shard in (
        Shard(batch.slice(row, 1)) for batch in batches for row in range(batch.num_rows)
    ):
        for i, vector in enumerate(vectors):
            top_hits[i] = shard.best(query_ids[i], vector, k, top_hits[i])
    if top_hits:
        ids, scores = zip(*top_hits)
        hit_query_ids = query_ids.repeat([len(hit_ids) for hit_ids in ids])
        yield pa.record_batch(
            [hit_query_ids, np.concatenate(ids), np.concatenate(scores)], _HITS_SCHEMA
        )
