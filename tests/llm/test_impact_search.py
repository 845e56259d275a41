"""Test impact-ordered top-k search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from newsflow.llm import impact_search, queries
from newsflow.sql import load_statement
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import frame

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors, query_id, k):
    def score(vec_id):
        dot_product = sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
        return max(-(2**63), min(dot_product, 2**63 - 1))

    scored = [
        (vec_id, score(vec_id)) for vec_id in sorted(vectors) if vec_id != query_id
    ]
    return sorted(scored, key=lambda pair: -pair[1])[:k]


def build_shard(matrix, first_id=0):
    ids = first_id + np.arange(len(matrix))
    table = pa.table({"shard": 0 * ids, "vec_id": ids, "vector": matrix.tolist()})
    return impact_search.Shard(impact_search.build_shard_index(table))


@pytest.mark.parametrize(
    "kind", ["dense", "sparse", "tied", "negative", "outlier", "huge"]
)
def test_shard_top_k_matches_brute_force(kind):
    rng = np.random.default_rng(0)
    dense = rng.normal(0, 130, (600, 12)).astype(np.int64)
    matrix = {
        "dense": dense,
        "sparse": dense * (rng.random(dense.shape) < 0.1),
        "tied": np.tile(dense[:6] // 100, (100, 1)),
        "negative": np.vstack([abs(dense[:1]), -abs(dense)]),
        "outlier": np.vstack([dense[:1] * 10**5, dense]),
        "huge": dense * 10**8,
    }[kind]
    shard = build_shard(matrix)
    vectors = dict(enumerate(matrix.tolist()))
    for query_id in range(30):
        actual = zip(*shard.best(query_id, matrix[query_id], 5))
        assert list(actual) == brute_force_top_k(vectors, query_id, 5)


def test_scan_terminates_early_when_impacts_are_skewed():
    matrix = (np.random.default_rng(0).normal(size=(4000, 32)) ** 3 * 100).astype(
        np.int64
    )
    shard = build_shard(matrix)
    eligible_mask = np.ones(len(matrix), bool)
    candidates, postings_read = shard.possible_members(matrix[0], eligible_mask, 10)
    _, total_postings = shard.possible_members(matrix[0], eligible_mask, 2000)
    assert len(candidates) <= len(matrix) / 16 and postings_read <= total_postings / 2


@pytest.mark.parametrize("spread", [1, 130])
def test_merging_hits_across_shards_preserves_tie_breaking(spread):
    matrix = np.random.default_rng(2).normal(0, spread, (900, 6)).astype(np.int64)
    shards = [
        build_shard(matrix[start : start + 300], start) for start in (600, 0, 300)
    ]
    vectors = dict(enumerate(matrix.tolist()))
    for query_id in range(0, 900, 30):
        hits = impact_search.Hits()
        for shard in shards:
            hits = shard.best(query_id, matrix[query_id], 5, hits)
        assert list(zip(*hits)) == brute_force_top_k(vectors, query_id, 5)


def test_score_threshold_from_another_shard_reduces_postings_read():
    matrix = np.random.default_rng(0).normal(0, 130, (4000, 32)).astype(np.int64)
    shard = build_shard(matrix)
    eligible_mask = np.arange(len(matrix)) > 0
    _, baseline_postings = shard.possible_members(matrix[0], eligible_mask, 10)
    _, postings_with_threshold = shard.possible_members(
        matrix[0], eligible_mask, 10, at_least=2 * matrix[0] @ matrix[0]
    )
    assert postings_with_threshold < baseline_postings


def test_sample_nearest_neighbors_match_reference_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert not {"CartesianProduct", "BroadcastExchange"} & set(
        get_physical_plan(result_df).split()
    )
    assert_matches_sql(result_df, load_statement("nearest_vectors"), sample_dir)


def test_handles_edge_case_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    valid_vectors = dict(enumerate(rng.normal(size=(150, 4)).round(1).tolist()))
    valid_vectors |= {
        -1: [],
        -2: [0.0] * 4,
        -3: [-1e-9],
        -4: [0.5] * 3000,
        -5: [1e9, 1e9],
        -6: [1e9],
    }
    invalid_vectors = [None, [1.0, None], [math.nan], [1.0, -math.inf]]
    rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, start=200),
    ]
    embeddings_df = with_conflicting_columns(frame(spark, EMBEDDINGS_SCHEMA, rows))

    vectors_df = impact_search.quantize_embeddings(embeddings_df, 1024)
    index = impact_search.build_index(vectors_df, shard_vectors=40)
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    top_k = {vec_id: brute_force_top_k(quantized, vec_id, 3) for vec_id in quantized}
    expected = [
        (vec_id, rank, *hit)
        for vec_id in top_k
        for rank, hit in enumerate(top_k[vec_id], start=1)
    ]
    assert_rows(
        impact_search.search_index(index, vectors_df, 3, block_queries=50), expected
    )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_handles_fewer_than_k_candidates(spark, count):
    embeddings_df = frame(
        spark, EMBEDDINGS_SCHEMA, [(n, [1e300]) for n in range(count)]
    )
    vectors_df = impact_search.quantize_embeddings(embeddings_df, 1024)
    result_df = impact_search.search_index(
        impact_search.build_index(vectors_df), vectors_df, 10
    )
    assert_rows(
        result_df, [(0, 1, 1, 2**63 - 1), (1, 1, 0, 2**63 - 1)] if count == 2 else []
    )
