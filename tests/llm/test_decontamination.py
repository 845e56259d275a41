"""Test leak detection against brute-force search, using synthetic items and paraphrases."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from newsflow.llm import decontamination, latent, queries
from newsflow.llm.arrays import to_list_array
from newsflow.llm.decontamination import (
    LeakSearchConfig,
    compare_words,
    drop_contaminated,
    find_leaks,
)
from newsflow.llm.words import WordHasher
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import VERY_LONG_TEXT, documents, prose, with_conflicting_columns
from tests.made_up import frame

BENCHMARK_SCHEMA = "item_id bigint, text string"
LOW_RANK_SEARCH = LeakSearchConfig(rank=16)


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for word in left:
        prev_row = row[:]
        for i, candidate in enumerate(right):
            row[i + 1] = max(row[i], prev_row[i + 1], prev_row[i] + (word == candidate))
    return row[-1]


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = np.random.default_rng(0)
    regions = rng.integers(0, 20, (200, 72))
    passages = rng.integers(0, 24, (200, 32))
    lcs_lengths, in_region = compare_words(regions, passages)
    assert lcs_lengths.tolist() == [
        reference_lcs_length(r[r > 0], p[p > 0]) for r, p in zip(regions, passages)
    ]
    assert (
        in_region == [np.isin(p, r[r > 0]) for r, p in zip(regions, passages)]
    ).all()


def test_windows_cover_every_word_without_crossing_text_boundaries():
    sizes = [0, 1, 12, 24, 25, 36, 37, 100]
    texts = [
        " ".join(f"t{size}w{position}" for position in range(size)) for size in sizes
    ]
    windows = latent.Windows(WordHasher(), pa.array(texts))
    ((_, passages),) = windows.batches()
    covered_words = [
        set(passages[windows.owners == text_index].flat) - {0}
        for text_index in range(len(texts))
    ]
    assert list(map(len, covered_words)) == sizes


def test_window_vectors_match_direct_embedding_at_full_and_shorter_widths():
    texts = pa.array([prose(size, size) for size in (0, 1, 13, 24, 25, 13_000, 0, 7)])
    word_vectors = np.random.default_rng(0).standard_normal((latent.NUM_FEATURES, 4))
    word_vectors[latent.PAD_WORD_ID] = 0
    word_ids, offsets = latent.encode_word_ids(WordHasher(), texts)
    expected_windows = [
        np.pad(text_word_ids[start : start + 20], (0, 20))[:20]
        for text_word_ids in np.split(word_ids, offsets[1:-1])
        for start in range(0, len(text_word_ids), latent.FINE_STRIDE)
    ]
    windows = latent.Windows(WordHasher(), texts)
    actual_vectors = []
    for window_indices, passages in windows.batches():
        vectors = latent.WindowVectors(windows, window_indices, word_vectors)
        assert np.allclose(vectors.whole(), latent.embed(passages, word_vectors))
        actual_vectors.append(dict(vectors.shorter([8, 20]))[20])
    assert np.allclose(
        np.vstack(actual_vectors),
        latent.embed(np.array(expected_windows), word_vectors),
    )


def build_matcher(items, texts, config):
    """Build a passage matcher using IDF weights from `texts` and a random projection basis."""
    hasher = WordHasher()
    feature_indices = latent.to_feature_indices(
        latent.encode_word_ids(hasher, texts)[0]
    )
    counts = np.bincount(feature_indices, minlength=latent.NUM_FEATURES)
    idf = np.log1p(len(feature_indices) / latent.WINDOW_WORDS / (counts + 1)).astype(
        np.float32
    )
    idf[latent.PAD_WORD_ID] = 0
    word_ids, offsets = latent.encode_word_ids(hasher, pa.array(items))
    passages, item_indices = latent.split_overlapping_passages(word_ids, offsets)
    passage_columns = {
        "item_id": item_indices,
        "item_words": np.diff(offsets)[item_indices],
        "answer": [
            word_ids[end - 1 : end].tobytes() for end in offsets[item_indices + 1]
        ],
        "words": to_list_array(passages),
    }
    basis = np.random.default_rng(0).standard_normal((latent.NUM_FEATURES, 16))
    return decontamination._PassageMatcher(
        pa.table(passage_columns), idf, idf[:, None] * basis, config
    )


def test_low_weight_windows_are_pruned_before_embedding(monkeypatch):
    items = [prose(f"item {n}", 15 + n) for n in range(50)]
    texts = pa.array(
        [f"{prose(0)} {items[7]}", *(prose(n, 500) for n in range(1, 100))]
    )
    embedded_indices = []
    original_window_vectors = latent.WindowVectors

    def spy_window_vectors(windows, window_indices, word_vectors):
        embedded_indices.extend(window_indices)
        return original_window_vectors(windows, window_indices, word_vectors)

    monkeypatch.setattr(latent, "WindowVectors", spy_window_vectors)
    evidence = build_matcher(items, texts, LOW_RANK_SEARCH)(texts).to_pylist()
    assert {match["item_id"] for match in evidence[0]} == {7}
    assert len(embedded_indices) < 0.1 * len(latent.Windows(WordHasher(), texts).starts)


@pytest.mark.parametrize(
    "search", [LOW_RANK_SEARCH, LeakSearchConfig(min_weight=4.0, min_weight_share=0.3)]
)
def test_pruning_low_weight_windows_does_not_change_evidence(monkeypatch, search):
    rng = random.Random(1)
    items = [prose(f"item {n}", 1 + n) for n in range(60)] + [
        "ba " * 20,
        "Velm Quill " * 9,
    ]

    def make_contaminated_text(seed):
        words = rng.choice(items).split()
        keep_probability = rng.uniform(0.4, 1)
        quote = " ".join(
            w if rng.random() < keep_probability else prose(rng.random(), 1)
            for w in words
        )
        return f"{prose(seed, seed % 130)} {quote} {prose(-seed, seed % 3 * 60)}"

    texts = pa.array(["", *map(make_contaminated_text, range(400))])
    monkeypatch.setattr(decontamination, "_HITS_AT_A_TIME", 100)
    matcher = build_matcher(items, texts, search)
    evidence = matcher(texts).to_pylist()
    assert sum(map(bool, evidence)) > 200
    monkeypatch.setattr(
        latent.Windows, "around", lambda self, *_: np.arange(len(self.starts))
    )
    assert evidence == matcher(texts).to_pylist()


def test_scatter_add_matches_numpy_for_rare_and_frequent_targets():
    rng = np.random.default_rng(0)
    targets = np.arange(600).repeat(np.arange(600))
    vectors = rng.standard_normal((50, 3))
    row_indices = rng.integers(0, 50, len(targets))
    actual, expected = np.ones((2, 600, 3))
    latent._scatter_add_rows(actual, targets, vectors, row_indices)
    np.add.at(expected, targets, vectors[row_indices])
    assert np.allclose(actual, expected)


def test_idf_and_randomized_svd_match_dense_reference(spark):
    rng = random.Random(0)
    topics = [[f"t{topic}w{word}" for word in range(12)] for topic in range(4)]
    texts = [
        " ".join(rng.choices(topics[n % 4], k=rng.randint(9, 24))) for n in range(300)
    ]
    rows = list(enumerate(texts))
    corpus_df = documents(spark, rows).repartition(3)
    focus_df = documents(spark, rows[:20])
    idf, num_windows = latent.compute_idf(corpus_df)

    word_ids, offsets = latent.encode_word_ids(WordHasher(), pa.array(texts))
    features_by_text = np.split(latent.to_feature_indices(word_ids), offsets[1:-1])
    counts = np.array(
        [
            np.bincount(features, minlength=latent.NUM_FEATURES)
            for features in features_by_text
        ]
    )
    assert num_windows == 300
    assert idf[1:] == pytest.approx(np.log(302 / (1 + (counts > 0).sum(axis=0)))[1:])
    normalized_tfidf = (
        counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    )
    matrix = np.vstack([normalized_tfidf / 300**0.5, normalized_tfidf[:20] / 20**0.5])
    singular_values = np.linalg.norm(
        matrix @ latent.fit_latent_basis(corpus_df, focus_df, idf, rank=4), axis=0
    )
    assert singular_values == pytest.approx(
        np.linalg.svdvals(matrix[:, matrix.any(axis=0)])[:4], 1e-3
    )


def test_sample_leaks_match_substring_search(spark, sample_dir, sample_documents):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    benchmark_df = queries.read_table(spark, sample_dir, "benchmark")
    items = [(item_id, normalize(text)) for item_id, text in benchmark_df.collect()]
    texts = sample_documents.text.map(normalize).items()
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert_rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )


def test_paraphrase_recall_with_far_more_items_than_dimensions(spark):
    rng = random.Random(5)
    items = [prose(f"item {n}", rng.randrange(15, 90)) for n in range(1500)]

    def paraphrase(item):
        return " ".join(
            w if rng.random() < 0.8 else prose(rng.random(), 1) for w in item.split()
        )

    paraphrases = [paraphrase(item) for item in items[:150]]
    contaminated_rows = [
        (n, f"{prose(n, 50 + n)} {text} {prose(-n)}")
        for n, text in enumerate(paraphrases)
    ]
    clean_rows = [(n, prose(n, 500)) for n in range(2000, 2300)]
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    multi_block_config = LeakSearchConfig(passages_per_block=2000)
    leaks_df = find_leaks(
        documents(spark, contaminated_rows + clean_rows),
        benchmark_df,
        multi_block_config,
    )

    pairs = enumerate(zip(map(str.split, paraphrases), map(str.split, items)))
    expected = {
        (n, n)
        for n, (text, item) in pairs
        if reference_lcs_length(text, item) >= 0.6 * len(item)
    }
    actual = set(collect_rows(leaks_df.select("doc_id", "item_id")))
    assert len(actual & expected) >= 0.95 * len(expected)
    assert sum(doc_id >= 2000 for doc_id, _ in actual) <= 0.01 * len(clean_rows)


def test_detects_short_items_at_any_offset_with_few_false_positives(spark):
    items = [prose(f"short {n}", 8 + n % 9) for n in range(360)]
    contaminated_rows = [
        (n, f"{prose(n, 30 + n % 25)} {item} {prose(-n)}")
        for n, item in enumerate(items)
    ]
    clean_rows = [(n, prose(n, 500)) for n in range(2000, 2400)]
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    leaks_df = find_leaks(
        documents(spark, contaminated_rows + clean_rows), benchmark_df
    )

    actual = set(collect_rows(leaks_df.select("doc_id", "item_id")))
    assert actual >= {(n, n) for n in range(len(items))}
    assert sum(doc_id >= 2000 for doc_id, _ in actual) <= 0.01 * len(clean_rows)


def test_detects_all_verbatim_items_in_large_benchmark(spark):
    items = [prose(f"short {n}", 8 + n % 12) for n in range(5000)]
    rows = [
        (n, f"{prose(n, 30 + n % 25)} {items[n]} {prose(-n, n % 31)}")
        for n in range(1000)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), frame(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    )
    assert not {(n, n) for n, _ in rows} - set(
        collect_rows(leaks_df.select("doc_id", "item_id"))
    )


def test_verbatim_items_of_any_length_bypass_cosine_threshold(spark):
    items = {
        size: " ".join(f"i{size}w{n}" for n in range(size))
        for size in (1, 2, 3, 8, 32, 59)
    }
    rows = [
        (
            100 * size + offset,
            f"{prose(offset, offset)} {item} {prose(size, offset % 3 * 20)}",
        )
        for size, item in items.items()
        for offset in range(40)
    ]
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, list(items.items()))
    exact_match_config = LeakSearchConfig(rank=16, min_cosine=2.0, min_weight=1.0)
    leaks_df = find_leaks(documents(spark, rows), benchmark_df, exact_match_config)
    expected = [(doc_id, doc_id // 100, 1.0) for doc_id, _ in rows]
    assert_rows(leaks_df.select("doc_id", "item_id", "lcs_share"), expected)


@pytest.mark.parametrize("quoted", [20, 25])
def test_detects_long_quote_from_any_offset_in_item(spark, quoted):
    item_words = [f"word{n}" for n in range(59)]
    quotes = [
        " ".join(item_words[start : start + quoted])
        for start in range(len(item_words) - quoted + 1)
    ]
    rows = [
        (n, f"{prose(n, 50 + n)} {quote} {prose(-n)}") for n, quote in enumerate(quotes)
    ]
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, [(0, " ".join(item_words))])
    leaks_df = find_leaks(documents(spark, rows), benchmark_df, LOW_RANK_SEARCH)
    assert_rows(leaks_df.select("doc_id", "item_id"), [(n, 0) for n, _ in rows])


def test_overlapping_passages_include_even_splits_and_leave_no_gaps():
    sizes = np.arange(200)
    offsets = np.append(0, sizes.cumsum())
    word_ids = np.arange(1, offsets[-1] + 1)
    passages, item_indices = latent.split_overlapping_passages(word_ids, offsets)
    assert set(map(tuple, passages)) >= set(
        map(tuple, latent.split_even_passages(word_ids, offsets)[0])
    )
    for size in sizes:
        item_passages = passages[item_indices == size]
        assert set(item_passages.flat) - {0} == set(
            word_ids[offsets[size] : offsets[size + 1]]
        )
        assert (np.diff(item_passages[:, 0]) <= 8).all()


def test_scattered_item_words_are_not_flagged(spark):
    item = "seven herons guard the copper gate of Velm at dawn"
    scattered = " ".join(f"{word} ba do ke li mo" for word in item.split())
    corpus_df = documents(
        spark, [(1, item), (2, scattered), *((n, prose(n)) for n in range(3, 40))]
    )
    leaks_df = find_leaks(
        corpus_df, frame(spark, BENCHMARK_SCHEMA, [(0, item)]), LOW_RANK_SEARCH
    )
    assert_rows(leaks_df.select("doc_id"), [(1,)])


def test_very_short_items_require_full_match_and_rare_words(spark):
    items = [(0, "Quill glazed the Velm orrery twice"), (1, "ba do ke"), (2, "Velm")]
    rows = [
        (1, f"{prose(1)} {items[0][1]} ba do ke"),
        (2, "Quill glazed the Velm orrery"),
    ]
    corpus_df = documents(spark, rows + [(n, prose(n)) for n in range(3, 40)])
    leaks_df = find_leaks(
        corpus_df, frame(spark, BENCHMARK_SCHEMA, items), LOW_RANK_SEARCH
    )
    assert_rows(leaks_df.select("doc_id", "item_id"), [(1, 0)])


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = "which painter from the island of Velm decorated the northern chapel during winter"
    paraphrase = "during winter the northern chapel was decorated by a painter from the isle of Velm"
    rows = [
        (1, f"{paraphrase}, namely Ada Quill."),
        (2, f"{paraphrase}, they say."),
        (3, "Ada Quill"),
    ]
    corpus_df = documents(spark, rows + [(n, prose(n)) for n in range(4, 40)])
    benchmark_df = frame(
        spark, f"{BENCHMARK_SCHEMA}, answer string", [(0, question, "Ada Quill")]
    )
    leaks_df = find_leaks(corpus_df, benchmark_df, LOW_RANK_SEARCH)
    assert_rows(
        leaks_df.select("doc_id", "lcs_share", "answer_found"), [(1, 5 / 13, True)]
    )


def test_edge_case_rows_are_filtered_by_text_only(spark, odd_documents):
    items = [
        *[(1, prose(6, 40).upper())] * 2,
        (2, prose(8, 30)),
        (None, prose("no id", 100)),
        (3, " ".join(VERY_LONG_TEXT.split()[-30:])),
        (4, None),
        (5, ""),
        (6, "12 34"),
    ]
    benchmark_df = with_conflicting_columns(
        frame(spark, "id bigint, text string", items)
    )
    benchmark_df = benchmark_df.withColumn("item_id", col("id"))
    leaks_df = find_leaks(odd_documents, benchmark_df, LOW_RANK_SEARCH).select(
        "doc_id", "item_id", "lcs_share"
    )
    assert_rows(
        leaks_df,
        [(6, 1, 1.0), (7, 1, 1.0), (8, 2, 1.0), (None, None, 1.0), (-9, 3, 1.0)],
    )

    contaminated_texts = {prose(6), prose(8), prose("no id"), VERY_LONG_TEXT}
    expected = [
        row for row in collect_rows(odd_documents) if row[1] not in contaminated_texts
    ]
    assert_rows(
        drop_contaminated(odd_documents, benchmark_df, LOW_RANK_SEARCH), expected
    )


def test_empty_corpus_or_benchmark_produces_no_leaks(spark, no_documents):
    rows = [(1, prose(1))]
    assert find_leaks(
        no_documents, frame(spark, BENCHMARK_SCHEMA, rows), LOW_RANK_SEARCH
    ).isEmpty()
    assert find_leaks(
        documents(spark, rows), frame(spark, BENCHMARK_SCHEMA, []), LOW_RANK_SEARCH
    ).isEmpty()
