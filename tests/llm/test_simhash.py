"""Tests for SimHash grouping against a brute-force all-pairs comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from newsflow.llm import queries, simhash
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.made_up import frame


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints, max_distance=4):
    groups = []
    for fp in set(fingerprints):
        neighbors = [
            g
            for g in groups
            if any(hamming_distance(fp, other) <= max_distance for other in g)
        ]
        groups = [group for group in groups if group not in neighbors] + [
            frozenset({fp}.union(*neighbors))
        ]
    return groups


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    "fixed", [0, 0x0F0F_3333_5555_00FF, to_signed_int64(2**64 - 2**7)]
)
def test_any_four_free_bits_are_excluded_by_some_mask(fixed):
    masks = np.array(simhash.build_covering_masks(4, fixed))
    free_bits = [
        to_signed_int64(1 << position)
        for position in range(64)
        if not fixed >> position & 1
    ]
    differences = np.fromiter(map(sum, combinations(free_bits, 4)), np.int64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert (
        len(masks) == 31 and (masks & fixed == fixed).all() and (masks != fixed).all()
    )


def test_every_mask_keeps_at_least_half_of_the_bits():
    assert (
        min(hamming_distance(mask, 0) for mask in simhash.build_covering_masks(4)) == 32
    )


@pytest.mark.parametrize(("max_distance", "bucket_limit"), [(4, 1024), (4, 24), (0, 1)])
def test_clusters_match_brute_force_even_with_oversized_buckets(
    spark, max_distance, bucket_limit
):
    rng = random.Random(2)
    centers = [0, *(rng.getrandbits(64) for _ in range(3))]
    fingerprints = [
        to_signed_int64(
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9)))
        )
        for center in centers
        for _ in range(250)
    ]
    fingerprints_df = frame(spark, "fingerprint bigint", [(fp,) for fp in fingerprints])
    clusters = simhash.cluster_fingerprints(
        fingerprints_df, max_distance, bucket_limit
    ).toPandas()
    actual = {
        frozenset(group) for _, group in clusters.groupby("component").fingerprint
    }
    assert actual == {
        group
        for group in reference_groups(fingerprints, max_distance)
        if len(group) > 1
    }


def test_sample_groups_match_brute_force(spark, sample_dir, sample_documents):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in sample_documents.text.items()
    }
    group_by_fp = {
        fp: group for group in reference_groups(fingerprints.values()) for fp in group
    }
    min_id_by_group = {
        group_by_fp[fp]: doc_id for doc_id, fp in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{fp:016x}", min_id_by_group[group_by_fp[fp]])
        for doc_id, fp in fingerprints.items()
    ]
    assert len(min_id_by_group) < len(group_by_fp) < len(fingerprints)
    assert_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_fingerprint_normalizes_only_ascii_case_and_whitespace(spark):
    texts = [
        "One two",
        "one\x0bTWO\r\n",
        "one\xa0two",
        "é",
        "É",
        "a b c d e",
        "a b c d a b c d",
    ]
    result_df = documents(spark, list(enumerate(texts))).select(
        "text", simhash.fingerprint("text")
    )
    assert_rows(
        result_df,
        [(text, to_signed_int64(reference_fingerprint(text))) for text in texts],
    )
    assert len({fp for _, fp in collect_rows(result_df)}) == len(texts) - 1


def test_assigns_expected_groups_to_edge_case_documents(odd_documents):
    group_ids = [1, 1, 1, 4, 5, 6, 6, 6, 8, 8, None, None, -9]
    expected = [
        (n, to_signed_int64(reference_fingerprint(text)), g)
        for (n, text), g in zip(EDGE_CASE_TEXTS, group_ids)
    ]
    assert_rows(simhash.find_near_duplicate_groups(odd_documents), expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark, odd_documents):
    near_duplicates = [
        (20, prose(20, 3000)),
        (10, prose(20, 3000) + " edited"),
        (None, prose(20, 3000)),
    ]
    input_df = odd_documents.unionByName(
        documents(spark, near_duplicates), allowMissingColumns=True
    )
    deduped_df = simhash.drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes and set(
        collect_rows(deduped_df)
    ) <= set(collect_rows(input_df))
    assert_rows(
        deduped_df.select("doc_id"),
        [(n,) for n in (1, 4, 5, 6, 8, 8, None, None, -9, 10)],
    )


def test_empty_input_returns_no_groups(no_documents):
    assert simhash.find_near_duplicate_groups(no_documents).isEmpty()
