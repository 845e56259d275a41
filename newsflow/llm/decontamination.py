"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Candidate generation compares document windows with benchmark passages by the cosine similarity of
their latent vectors; short passages are also compared with windows of their own length. This
ignores word order and tolerates substitutions. A window that shares a word trigram with a passage,
or contains all of a shorter one, is also a candidate, so exact quotes never depend on similarity.

Each candidate is then verified on the words themselves, within a span of about twice the passage
length, using the longest common subsequence (LCS), the matched share of the passage's IDF weight,
and whether the item's answer appears nearby. A cheap upper bound on the matched weight prunes
windows whose candidates would all fail verification, so it does not affect the results.

The corpus is scanned without a shuffle. The benchmark is sent to tasks in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from newsflow.llm import latent
from newsflow.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from newsflow.llm.latent import (
    FINE_STRIDE,
    MAX_PASSAGE_WORDS,
    PAD_WORD_ID,
    WINDOW_WORDS,
    Windows,
)
from newsflow.llm.texts import (
    iter_text_chunks,
    map_texts,
    chunk_by_size,
    text_digest,
    sanitize_text,
)
from newsflow.llm.words import WordHasher
from newsflow.operators.joins import prepare_lookup_table
from newsflow.workspace import IntermediateStore

_PASSAGE_SCHEMA = "item_id bigint, item_words bigint, answer binary, words array<int>"
_EVIDENCE_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)
# An item with no answer is treated as a cloze test on this many trailing words.
_TRAILING_WORDS = 3
_SPAN_STRIDE = 4
_WINDOWS_PER_TASK = 2**22
_CANDIDATES_AT_A_TIME = 2048
_HITS_AT_A_TIME = 2**18
_GRAM_WORDS = 3
_GRAM_BASE = 0x9E3779B97F4A7C15
_GRAM_FILTER_BITS = 20
_WORD_BUCKETS, _WORD_SLOTS = 2**11, 2**18
# The bound assumes a passage's most common words match, up to this share of its required weight.
_ASSUMED_MATCH_SHARE = 0.4
_WEIGHT_ROUNDING = 1e-2


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for fitting and searching the latent space, and thresholds for reporting a leak.

    IDF, each of the SVD's `corpus_passes`, and the search all scan the full corpus. A passage has
    leaked if the matched words account for `min_weight_share` of its IDF and `min_lcs_share` of
    its words appear in order (`min_lcs_share_with_answer` if the answer is also present). Common
    words can co-occur by chance, so the matched words must also reach a total IDF of `min_weight`
    or cover the entire passage. Items shorter than `min_item_words` must meet both conditions.
    """

    rank: int = 128
    corpus_passes: int = 1
    passages_per_block: int = 8192
    min_item_words: int = 8
    min_cosine: float = 0.6
    min_weight: float = 24.0
    min_weight_share: float = 0.5
    min_lcs_share: float = 0.6
    min_lcs_share_with_answer: float = 0.35


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per (document, benchmark item) pair with at least one matching passage.

    `benchmark` has `item_id`, `text` and optionally `answer`. The output has `doc_id`,
    `text_digest`, `item_id`, and the maximum `cosine`, `lcs_share` and `answer_found` over the
    matching passages. Null and empty texts never match, null ids are preserved, and duplicate rows
    on either side count once. If either input is empty, so is the result. Extra columns are
    ignored. A leak found by an exact n-gram match may have a `cosine` below `min_cosine`.
    """
    store = IntermediateStore()
    idf, num_windows = latent.compute_idf(documents)
    passages, metrics = store.save(
        _build_item_passages(benchmark).distinct(), count=count("*")
    )

    # Each SVD task emits a full matrix, so coalesce to amortize that cost over enough text.
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    corpus = documents.coalesce(max(parallelism, num_windows // _WINDOWS_PER_TASK))
    basis = latent.fit_latent_basis(
        corpus, benchmark, idf, config.rank, config.corpus_passes
    )
    word_vectors = idf[:, None] * basis

    num_blocks = 1 + metrics["count"] // config.passages_per_block
    block_results = []
    for block in range(num_blocks):
        block_passages = passages.where(
            pmod(xxhash64("item_id", "words"), num_blocks) == block
        ).toArrow()
        matcher = partial(_PassageMatcher, block_passages, idf, word_vectors, config)
        evidence = inline(
            map_texts("text", matcher, from_arrow_type(pa.list_(_EVIDENCE_TYPE)))
        )
        matches = documents.select(
            "doc_id", text_digest("text").alias("text_digest"), evidence
        )
        block_results.append(store.save(_aggregate_best_evidence(matches))[0])
    return store.finish(
        reduce(lambda acc, df: _aggregate_best_evidence(acc.union(df)), block_results)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, leaving all columns unchanged.

    The join key is the text digest, so null texts are kept and null or duplicate ids do not
    affect other rows.
    """
    leaked_digests = prepare_lookup_table(
        find_leaks(documents, benchmark, config).select("text_digest").distinct()
    )
    keyed_documents = documents.select(
        text_digest("text").alias("text_digest"), struct("*").alias("row")
    )
    return keyed_documents.join(leaked_digests, "text_digest", "left_anti").select(
        "row.*"
    )


def compare_words(
    regions: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the LCS length and a mask of the passage words present in the region.

    Uses bit-parallel LCS (Crochemore et al., 2001): a row of the dynamic programming table fits in
    one integer, so each region word costs a few operations, vectorized across all pairs.
    """
    is_equal = np.ascontiguousarray(regions.T)[:, :, None] == passages
    match_masks = _to_bitmask(is_equal) & _to_bitmask(passages != PAD_WORD_ID)
    unmatched = np.full(len(passages), 2**MAX_PASSAGE_WORDS - 1, np.uint32)
    for match_mask in match_masks:
        matched = unmatched & match_mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    is_present = np.unpackbits(
        np.bitwise_or.reduce(match_masks).view(np.uint8), bitorder="little"
    )
    return np.bitwise_count(~unmatched), is_present.reshape(passages.shape)


def _to_bitmask(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis, which has one flag per passage word, into a single integer."""
    return (
        np.packbits(flags.ravel(), bitorder="little")
        .view("<u4")
        .reshape(flags.shape[:-1])
    )


def _build_item_passages(benchmark: DataFrame) -> DataFrame:
    """Split benchmark items into passages, each with the item's word count and answer word ids.

    Passages overlap, so a quote from the middle of an item scores like one from its start.
    """

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_chunks(batch["text"])
        ):
            words, offsets = latent.encode_word_ids(hasher, chunk["text"])
            label_words, label_offsets = latent.encode_word_ids(hasher, chunk["answer"])
            item_lengths = np.diff(offsets)
            label_lengths = np.diff(label_offsets)
            answer_lengths = np.where(
                label_lengths, label_lengths, np.minimum(item_lengths, _TRAILING_WORDS)
            )
            answer_ends = np.where(
                label_lengths, len(words) + label_offsets[1:], offsets[1:]
            )
            answers = np.concatenate([words, label_words])[
                concat_ranges(answer_ends - answer_lengths, answer_lengths)
            ]

            passages, item_indices = latent.split_overlapping_passages(words, offsets)
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(item_indices),
                    "item_words": item_lengths[item_indices],
                    "answer": to_binary_array(
                        answers, lengths_to_offsets(answer_lengths)
                    ).take(item_indices),
                    "words": to_list_array(passages),
                }
            )

    items = benchmark.select(
        col("item_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        sanitize_text("answer" if "answer" in benchmark.columns else lit(None)).alias(
            "answer"
        ),
    )
    return items.mapInArrow(split_items, _PASSAGE_SCHEMA)


def _aggregate_best_evidence(matches: DataFrame) -> DataFrame:
    max_exprs = (
        F.max(name).alias(name) for name in ("cosine", "lcs_share", "answer_found")
    )
    return matches.groupBy("doc_id", "text_digest", "item_id").agg(*max_exprs)


def _hash_ngrams(rows: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` words in each row."""
    words = rows.astype(np.uint64)
    num_ngrams = rows.shape[1] - size + 1
    hashes = np.zeros((len(rows), num_ngrams), np.uint64)
    for offset in range(size):
        hashes += words[:, offset : offset + num_ngrams]
        hashes *= np.uint64(_GRAM_BASE)
    return hashes


class _NgramIndex:
    """Inverted index from `_GRAM_WORDS`-grams to passages. A shorter passage is a single n-gram."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        sizes = np.minimum(lengths, _GRAM_WORDS)
        self._sizes = np.unique(sizes).tolist()
        hashes = np.zeros(words.shape, np.uint64)
        for size in self._sizes:
            ngram_hashes = _hash_ngrams(words[sizes == size], size)
            hashes[sizes == size, : ngram_hashes.shape[1]] = ngram_hashes
        ngram_counts = lengths - sizes + 1
        passage_ids = lengths_to_segment_ids(ngram_counts)
        hashes = hashes[passage_ids, concat_ranges(0, ngram_counts)]
        self._passages = passage_ids[hashes.argsort()]
        self._hashes, self._counts = np.unique(hashes, return_counts=True)
        self._firsts = lengths_to_offsets(self._counts)
        self._may_hold = np.zeros(2**_GRAM_FILTER_BITS, bool)
        self._may_hold[self._hashes >> (64 - _GRAM_FILTER_BITS)] = True

    def hits(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window rows, passage ids) for all pairs that share an n-gram."""
        for size in self._sizes:
            hashes = _hash_ngrams(windows, size)
            flat_indices = np.flatnonzero(
                self._may_hold[hashes >> (64 - _GRAM_FILTER_BITS)]
            )
            query_hashes = hashes.take(flat_indices)
            ngram_ids = self._hashes.searchsorted(query_hashes)
            is_hit = self._hashes.take(ngram_ids, mode="clip") == query_hashes
            rows = flat_indices[is_hit] // hashes.shape[1]
            ngram_ids = ngram_ids[is_hit]
            for chunk in chunk_by_size(self._counts[ngram_ids], _HITS_AT_A_TIME):
                starts = self._firsts[ngram_ids[chunk]]
                counts = self._counts[ngram_ids[chunk]]
                yield rows[chunk].repeat(counts), self._passages[
                    concat_ranges(starts, counts)
                ]


class _WeightBoundFilter:
    """Prefilter that finds text spans that could reach some passage's required IDF weight.

    A passage's most common words are assumed to match, so only rarer ones are looked up. Hash
    collisions and repeated words also count as matches. All of this can only overestimate weight.
    """

    def __init__(
        self,
        words: np.ndarray,
        weights: np.ndarray,
        required_weights: np.ndarray,
        span_widths: np.ndarray,
    ):
        weight_order = np.arange(len(words))[:, None], weights.argsort(axis=1)
        words = words[weight_order].astype(np.int64)
        weights = weights[weight_order]
        is_assumed_match = (
            weights.cumsum(axis=1) < required_weights[:, None] * _ASSUMED_MATCH_SHARE
        )
        self._lacking = (
            required_weights
            - (weights * is_assumed_match).sum(axis=1)
            - _WEIGHT_ROUNDING
        )
        self._widths = span_widths

        rare_indices = np.nonzero(~is_assumed_match & (words != PAD_WORD_ID))
        keys = (words[rare_indices] & (_WORD_SLOTS - 1)) << 32 | rare_indices[0]
        keys, inverse = np.unique(keys, return_inverse=True)
        self._weights = np.bincount(inverse, weights[rare_indices])
        # Use the smallest dtype, since NumPy sorts narrow integers in linear time.
        self._passages = (keys & 0xFFFFFFFF).astype(np.min_scalar_type(len(words)))
        self._counts = np.bincount(keys >> 32, minlength=_WORD_SLOTS).astype(np.int32)
        self._firsts = lengths_to_offsets(self._counts)

    def places(self, words: np.ndarray) -> np.ndarray:
        """Return sorted positions in `words` such that every span with enough weight contains one."""
        is_candidate = np.zeros(len(words), bool)
        hit_positions = np.flatnonzero(self._counts.take(words & (_WORD_SLOTS - 1)) > 0)
        slots = words[hit_positions] & (_WORD_SLOTS - 1)
        counts = self._counts[slots]
        for chunk in chunk_by_size(counts, _HITS_AT_A_TIME):
            extended_chunk = slice(chunk.start, chunk.stop + self._widths.max())
            postings = concat_ranges(
                self._firsts[slots[extended_chunk]], counts[extended_chunk]
            )
            passage_order = self._passages[postings].argsort(kind="stable")
            postings = postings[passage_order]
            positions = hit_positions[extended_chunk].repeat(counts[extended_chunk])[
                passage_order
            ]
            passage_ids = self._passages[postings].astype(np.int64)
            keys = passage_ids << 32 | positions
            prefix_sums = np.append(0, self._weights[postings].cumsum())
            span_weights = (
                prefix_sums[keys.searchsorted(keys + self._widths[passage_ids])]
                - prefix_sums[:-1]
            )
            is_candidate[positions[span_weights >= self._lacking[passage_ids]]] = True
        return np.flatnonzero(is_candidate)


class _PassageMatcher:
    """Match texts against a block of passages and list, per text, the evidence for each match."""

    def __init__(
        self,
        passages: pa.Table,
        idf: np.ndarray,
        word_vectors: np.ndarray,
        config: LeakSearchConfig,
    ):
        self._hasher = WordHasher()
        self._word_vectors = word_vectors
        self._search = config
        self._items = passages.drop_columns("words").to_pylist()
        self._words = to_matrix(passages["words"].combine_chunks(), MAX_PASSAGE_WORDS)
        self._vectors = latent.embed(self._words, word_vectors)
        self._lengths = (self._words != PAD_WORD_ID).sum(axis=1)
        self._weights = idf[latent.to_feature_indices(self._words)]
        total_weights = self._weights.sum(axis=1)
        self._needed_weights = np.where(
            passages["item_words"].to_numpy() < config.min_item_words,
            np.maximum(total_weights, config.min_weight),
            np.clip(
                total_weights * config.min_weight_share,
                config.min_weight,
                total_weights,
            ),
        )
        # Keep spans wide enough that a one- or two-word passage cannot fall between two of them.
        self._stretch_widths = self._lengths + np.maximum(
            self._lengths, _SPAN_STRIDE - 1
        )
        self._bound = _WeightBoundFilter(
            self._words, self._weights, self._needed_weights, self._stretch_widths
        )
        self._grams = _NgramIndex(self._words, self._lengths)
        self._buckets = self._words & (_WORD_BUCKETS - 1)
        widths = np.maximum((self._lengths + 1) // FINE_STRIDE, 1) * FINE_STRIDE
        self._short = {
            width: np.flatnonzero(widths == width)
            for width in np.unique(widths[widths < WINDOW_WORDS]).tolist()
        }

    def __call__(self, texts: pa.Array) -> pa.Array:
        windows = Windows(self._hasher, texts)
        evidence = [[] for _ in range(len(texts))]
        candidate_windows = windows.around(
            self._bound.places(windows.words), WINDOW_WORDS
        )
        for window_ids, words in windows.batches(candidate_windows):
            cosines = self._cosines(
                latent.WindowVectors(windows, window_ids, self._word_vectors)
            )
            is_candidate = cosines >= self._search.min_cosine
            for hits in self._grams.hits(words):
                is_candidate[hits] = True
            candidates = self._heavy_enough(
                windows.surroundings(window_ids, WINDOW_WORDS), is_candidate
            )
            for start in range(0, len(candidates), _CANDIDATES_AT_A_TIME):
                chunk = candidates[start : start + _CANDIDATES_AT_A_TIME]
                rows, passage_ids = np.unravel_index(chunk, cosines.shape)
                verified = self._check(
                    windows, window_ids[rows], passage_ids, cosines.flat[chunk]
                )
                for window_id, match in verified:
                    evidence[windows.owners[window_id]].append(match)
        return pa.array(evidence, pa.list_(_EVIDENCE_TYPE))

    def _cosines(self, window_vectors: latent.WindowVectors) -> np.ndarray:
        """Return the window-by-passage cosine similarity matrix.

        A window takes the score of a shorter window that starts in it, if that score is higher
        and reaches `min_cosine`.
        """
        cosines = window_vectors.whole() @ self._vectors.T
        for width, vectors in window_vectors.shorter(self._short):
            passage_ids = self._short[width]
            short_cosines = vectors @ self._vectors[passage_ids].T
            match_indices = np.flatnonzero(short_cosines >= self._search.min_cosine)
            starts, columns = np.divmod(match_indices, len(passage_ids))
            flat_indices = (
                window_vectors.rows[starts] * len(self._words) + passage_ids[columns]
            )
            np.maximum.at(
                cosines.ravel(), flat_indices, short_cosines.take(match_indices)
            )
        return cosines

    def _heavy_enough(
        self, regions: np.ndarray, is_candidate: np.ndarray
    ) -> np.ndarray:
        """Return flat indices of candidates whose region could reach the passage's required weight.

        Bucket collisions count as matches. This only overestimates weight, so no leak is missed.
        """
        has_bucket = np.zeros(len(regions) * _WORD_BUCKETS, bool)
        row_offsets = np.arange(len(regions))[:, None] * _WORD_BUCKETS
        has_bucket[row_offsets + (regions & (_WORD_BUCKETS - 1))] = True
        candidates = np.flatnonzero(is_candidate)
        meets_threshold = np.zeros(len(candidates), bool)
        for start in range(0, len(candidates), _CANDIDATES_AT_A_TIME):
            chunk = slice(start, start + _CANDIDATES_AT_A_TIME)
            rows, passage_ids = np.divmod(candidates[chunk], len(self._words))
            is_present = has_bucket.take(row_offsets[rows] + self._buckets[passage_ids])
            weights = (self._weights[passage_ids] * is_present).sum(axis=1)
            meets_threshold[chunk] = weights >= self._needed_weights[passage_ids]
        return candidates[meets_threshold]

    def _shares(self, regions: np.ndarray, passage_ids: np.ndarray) -> np.ndarray:
        """Return LCS length over passage length per pair, or 0 if the matched weight is too low."""
        lcs_lengths, is_present = compare_words(regions, self._words[passage_ids])
        weights = (self._weights[passage_ids] * is_present).sum(axis=1)
        return (
            (weights >= self._needed_weights[passage_ids])
            * lcs_lengths
            / self._lengths[passage_ids]
        )

    def _shares_in_a_stretch(
        self, regions: np.ndarray, passage_ids: np.ndarray
    ) -> np.ndarray:
        """Return each region's maximum `_shares` over sliding spans of twice the passage length."""
        positions = np.arange(regions.shape[1])
        relative_positions = positions - positions[::_SPAN_STRIDE, None]
        widths = self._stretch_widths[passage_ids, None, None]
        is_inside = (relative_positions >= 0) & (relative_positions < widths)
        spans = np.where(is_inside, regions[:, None], PAD_WORD_ID).reshape(
            -1, len(positions)
        )
        shares = self._shares(spans, passage_ids.repeat(len(relative_positions)))
        return shares.reshape(len(passage_ids), len(relative_positions)).max(axis=1)

    def _check(
        self,
        windows: Windows,
        window_ids: np.ndarray,
        passage_ids: np.ndarray,
        cosines: np.ndarray,
    ) -> Iterator[tuple[int, tuple]]:
        config = self._search
        regions = windows.surroundings(window_ids, WINDOW_WORDS)
        shares = self._shares(regions, passage_ids)
        candidates = np.flatnonzero(shares)
        if len(candidates):
            shares[candidates] = self._shares_in_a_stretch(
                regions[candidates], passage_ids[candidates]
            )
        for idx in np.flatnonzero(shares):
            item = self._items[passage_ids[idx]]
            search_radius = item["item_words"] + len(item["answer"]) + WINDOW_WORDS
            answer_found = (
                item["answer"]
                in windows.surroundings(window_ids[[idx]], search_radius).tobytes()
            )
            min_share = (
                config.min_lcs_share_with_answer
                if answer_found
                else config.min_lcs_share
            )
            if shares[idx] >= min_share:
                cosine = min(round(float(cosines[idx]), 4), 1.0)
                yield window_ids[idx], (
                    item["item_id"],
                    cosine,
                    shares[idx],
                    answer_found,
                )
