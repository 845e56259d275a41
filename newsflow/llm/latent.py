"""Latent semantic analysis of passages using hashed TF-IDF and a distributed randomised SVD.

A passage is a row of 32-bit word ids, padded with `PAD_WORD_ID`. The low bits of an id give the
word's TF-IDF feature index (the hashing trick), so there is no vocabulary to collect or truncate.
"""

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsflow.llm.arrays import (
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_padded_matrix,
    concat_ranges,
)
from newsflow.llm.texts import iter_text_chunks, map_batches, sanitize_text
from newsflow.llm.words import WordHasher

NUM_FEATURES = 2**14
PAD_WORD_ID = 0
WINDOW_WORDS = 24
MAX_PASSAGE_WORDS = 32
FINE_STRIDE = 4

_STRIDE = WINDOW_WORDS // 2
_PASSAGE_STRIDE = 8
_OVERSAMPLING, _STARTING_PASSES = 8, 2
# Added to every eigenvalue to keep the basis full rank even with very few passages.
_SHIFT = 1e-5
_WINDOWS_AT_A_TIME = 1024
_PASSAGES_AT_A_TIME = 8192
# Number of vectors summed per batch, chosen to fit in the CPU cache.
_TERMS_PER_BATCH = 512


def encode_word_ids(
    hasher: WordHasher, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened word ids and per-text offsets. Feature 0 is reserved for `PAD_WORD_ID`."""
    ids, offsets = hasher(texts, lambda hashes: hashes[0].astype(np.int32))
    return ids + (to_feature_indices(ids) == 0), offsets


def to_feature_indices(words: np.ndarray) -> np.ndarray:
    """Map each word id to its TF-IDF feature index."""
    return words & (NUM_FEATURES - 1)


class Windows:
    """Sliding windows of `WINDOW_WORDS` words with 50% overlap, covering each text in full."""

    def __init__(self, hasher: WordHasher, texts: pa.Array):
        self.words, offsets = encode_word_ids(hasher, texts)
        text_lengths = np.diff(offsets)
        window_counts = np.maximum(-(-text_lengths // _STRIDE) - 1, text_lengths > 0)
        self.owners = lengths_to_segment_ids(window_counts)
        self.text_starts, self.text_ends = (
            offsets[self.owners],
            offsets[self.owners + 1],
        )
        self.starts = self.text_starts + concat_ranges(0, window_counts) * _STRIDE

    def batches(
        self, subset: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window indices, passages) for all windows, or only for `subset`."""
        window_indices = np.arange(len(self.starts)) if subset is None else subset
        for batch_start in range(0, len(window_indices), _WINDOWS_AT_A_TIME):
            batch_indices = window_indices[
                batch_start : batch_start + _WINDOWS_AT_A_TIME
            ]
            yield batch_indices, self.surroundings(batch_indices, 0)

    def around(self, places: np.ndarray, margin: int) -> np.ndarray:
        """Return the indices of the windows whose `surroundings` contain any of `places`.

        `places` are positions in `words`, sorted in ascending order.
        """
        starts = np.maximum(self.starts - margin, self.text_starts)
        ends = np.minimum(starts + WINDOW_WORDS + 2 * margin, self.text_ends)
        return np.flatnonzero(places.searchsorted(starts) < places.searchsorted(ends))

    def surroundings(self, window_indices: np.ndarray, margin: int) -> np.ndarray:
        """Return each window's word ids plus `2 * margin` context words, within its text."""
        starts = np.maximum(
            self.starts[window_indices] - margin, self.text_starts[window_indices]
        )
        width = WINDOW_WORDS + 2 * margin
        return to_padded_matrix(
            self.words, starts, self.text_ends[window_indices], width, PAD_WORD_ID
        )


class WindowVectors:
    """Unit vectors for selected windows, and for shorter windows at every `FINE_STRIDE` words.

    Window indices must be ascending. The word vectors of each stride are summed once and reused
    for all window widths.
    """

    def __init__(
        self, windows: Windows, window_indices: np.ndarray, word_vectors: np.ndarray
    ):
        starts = windows.starts[window_indices]
        ends = windows.text_ends[window_indices]
        owned_word_counts = np.where(
            ends - starts <= WINDOW_WORDS, ends - starts, _STRIDE
        )
        owned_stride_counts = -(-owned_word_counts // FINE_STRIDE)
        # Add extra strides where the text may continue in a window that was not selected.
        stride_counts = owned_stride_counts + (
            np.diff(window_indices, append=-1) != 1
        ) * (WINDOW_WORDS // FINE_STRIDE)
        self.rows = lengths_to_segment_ids(owned_stride_counts)
        self._firsts = lengths_to_offsets(stride_counts)[:-1]
        self._own = concat_ranges(self._firsts, owned_stride_counts)
        starts = (
            starts.repeat(stride_counts) + concat_ranges(0, stride_counts) * FINE_STRIDE
        )
        ends = ends.repeat(stride_counts)
        words = to_padded_matrix(windows.words, starts, ends, FINE_STRIDE, PAD_WORD_ID)
        self._sums = _sum_rows(word_vectors, to_feature_indices(words))
        self._words_left = ends - starts

    def whole(self) -> np.ndarray:
        """Return the unit vector of each full window of `WINDOW_WORDS` words."""
        vectors = self._sums[self._firsts]
        for stride in range(1, WINDOW_WORDS // FINE_STRIDE):
            self._extend(vectors, self._firsts, stride)
        return _l2_normalize(vectors)

    def shorter(self, widths: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (width, unit vectors) for each width, which must be a multiple of `FINE_STRIDE`.

        `rows` maps each vector to the window it starts in.
        """
        vectors = np.zeros_like(self._sums[: len(self._own)])
        for stride in range(max(widths, default=0) // FINE_STRIDE):
            self._extend(vectors, self._own, stride)
            if (width := (stride + 1) * FINE_STRIDE) in widths:
                yield width, _l2_normalize(vectors)

    def _extend(
        self, vectors: np.ndarray, start_indices: np.ndarray, stride: int
    ) -> None:
        finished_rows = np.flatnonzero(
            self._words_left[start_indices] <= stride * FINE_STRIDE
        )
        finished_vectors = vectors[finished_rows]
        vectors += self._sums[stride:][start_indices]
        vectors[finished_rows] = finished_vectors


def split_even_passages(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of at most `MAX_PASSAGE_WORDS` words.

    Return the passages and the text index of each.
    """
    text_lengths = np.diff(offsets)
    passage_counts = -(-text_lengths // MAX_PASSAGE_WORDS)
    text_indices = lengths_to_segment_ids(passage_counts)
    positions = concat_ranges(0, passage_counts)
    starts, ends = (
        offsets[text_indices]
        + text_lengths[text_indices]
        * [positions, positions + 1]
        // passage_counts[text_indices]
    )
    return (
        to_padded_matrix(words, starts, ends, MAX_PASSAGE_WORDS, PAD_WORD_ID),
        text_indices,
    )


def split_overlapping_passages(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `split_even_passages`, but add overlapping passages of the same length.

    Consecutive passages start at most `_PASSAGE_STRIDE` words apart.
    """
    text_lengths = np.diff(offsets)
    even_counts = np.maximum(-(-text_lengths // MAX_PASSAGE_WORDS), 1)
    steps = -(-text_lengths // (even_counts * _PASSAGE_STRIDE))
    passage_counts = (even_counts - 1) * steps + (text_lengths > 0)
    text_indices = lengths_to_segment_ids(passage_counts)
    positions = concat_ranges(0, passage_counts)
    bounds = (
        text_lengths[text_indices]
        * [positions, positions + steps[text_indices]]
        // (even_counts * steps)[text_indices]
    )
    starts, ends = offsets[text_indices] + bounds
    return (
        to_padded_matrix(words, starts, ends, MAX_PASSAGE_WORDS, PAD_WORD_ID),
        text_indices,
    )


def compute_idf(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Return each feature's IDF over the windows of all documents, and the total window count."""

    def accumulate_counts(
        hasher: WordHasher, texts: pa.Array, counts: np.ndarray
    ) -> None:
        for _, passages in Windows(hasher, texts).batches():
            features = np.sort(to_feature_indices(passages), axis=1)
            distinct_features = features[np.diff(features, prepend=PAD_WORD_ID) != 0]
            counts[:, 0] += np.bincount(distinct_features, minlength=NUM_FEATURES)
            counts[PAD_WORD_ID] += len(passages)

    counts = _sum_over_texts(documents, accumulate_counts, 1, pa.float64())[:, 0]
    idf = np.log((counts[PAD_WORD_ID] + 2) / (counts + 1)).astype(np.float32)
    idf[PAD_WORD_ID] = 0
    return idf, int(counts[PAD_WORD_ID])


def fit_latent_basis(
    corpus_df: DataFrame,
    focus_df: DataFrame,
    idf: np.ndarray,
    rank: int,
    corpus_passes: int = 1,
) -> np.ndarray:
    """Return the leading right singular vectors of the passage TF-IDF matrix, as columns.

    The matrix rows come from `split_even_passages` on both inputs, scaled so that the small
    `focus_df` has the same total weight as the corpus. Uses randomised subspace iteration (Halko,
    Martinsson and Tropp, 2011). In each pass, a task computes `A.T @ A @ basis` for its own rows
    `A`, so only one partial sum per feature and task is shuffled. The initial passes read only
    `focus_df` to warm-start the random basis, so that a single corpus pass can be enough.
    """
    product = np.random.default_rng(0).standard_normal(
        (NUM_FEATURES, rank + _OVERSAMPLING)
    )
    for input_dfs in [[focus_df]] * _STARTING_PASSES + [
        [focus_df, corpus_df]
    ] * corpus_passes:
        basis = _orthonormalize(product)
        product[:] = _SHIFT * basis
        for df in input_dfs:
            product += _mean_gram_product(df, idf, basis)
            pa.default_memory_pool().release_unused()
    _, eigenvectors = np.linalg.eigh(basis.T @ product)
    return _orthonormalize(product @ eigenvectors[:, : -rank - 1 : -1])


def embed(passages: np.ndarray, word_vectors: np.ndarray) -> np.ndarray:
    """Embed passages as unit vectors. `word_vectors` is the basis with rows scaled by IDF."""
    return _l2_normalize(_sum_rows(word_vectors, to_feature_indices(passages)))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt(np.vecdot(vectors, vectors)), 1e-12)[:, None]


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return the Q factor using Cholesky QR, which avoids copying a tall matrix."""
    r_factor = np.linalg.cholesky(matrix.T @ matrix, upper=True)
    return (matrix @ np.linalg.inv(r_factor)).astype(np.float32)


def _sum_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.empty((len(rows), table.shape[1]), table.dtype)
    ones = np.ones(rows.shape[1], table.dtype)
    batch_size = max(_TERMS_PER_BATCH // rows.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        terms = table.take(rows[start : start + batch_size].T, axis=0)
        np.dot(
            ones,
            terms.reshape(len(ones), -1),
            out=total[start : start + batch_size].ravel(),
        )
    return total


def _mean_gram_product(
    table: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return the mean of `outer(x, x @ basis)` over the passages' unit TF-IDF vectors `x`."""
    word_vectors = idf[:, None] * basis

    def accumulate_product(
        hasher: WordHasher, texts: pa.Array, product: np.ndarray
    ) -> None:
        passages, _ = split_even_passages(*encode_word_ids(hasher, texts))
        for batch_start in range(0, len(passages), _PASSAGES_AT_A_TIME):
            features = to_feature_indices(
                passages[batch_start : batch_start + _PASSAGES_AT_A_TIME]
            )
            packed_keys = features.T << 16 | np.arange(len(features), dtype=np.int32)
            unique_keys, term_counts = np.unique(packed_keys, return_counts=True)
            column = unique_keys >> 16
            row = unique_keys & 0xFFFF
            squared_norms = np.bincount(row, (idf[column] * term_counts) ** 2).astype(
                np.float32
            )
            projected = _sum_rows(word_vectors, features) / squared_norms[:, None]
            term_counts[column == PAD_WORD_ID] = 0
            _scatter_add_rows(
                product, column.repeat(term_counts), projected, row.repeat(term_counts)
            )
        product[PAD_WORD_ID] += len(passages)

    product = _sum_over_texts(table, accumulate_product, basis.shape[1], pa.float32())
    product *= idf[:, None] / max(product[PAD_WORD_ID, 0], 1)
    return product


def _scatter_add_rows(
    total: np.ndarray, targets: np.ndarray, vectors: np.ndarray, rows: np.ndarray
) -> None:
    """Add each `vectors[rows[i]]` to `total[targets[i]]`. `targets` must be sorted ascending.

    The few frequent targets are handled by one dense matrix product. The rest are bucketed by row
    count, summed per bucket and written once. This is many times faster than `numpy.add.at`.
    """
    counts = np.bincount(targets)
    offsets = lengths_to_offsets(counts)
    frequent_targets = np.flatnonzero(counts > _TERMS_PER_BATCH)
    is_frequent = counts[targets] > _TERMS_PER_BATCH
    flat_indices = (
        lengths_to_segment_ids(counts[frequent_targets]) * len(vectors)
        + rows[is_frequent]
    )
    weights = np.bincount(
        flat_indices, minlength=len(frequent_targets) * len(vectors)
    ).astype(vectors.dtype)
    total[frequent_targets] += (
        weights.reshape(len(frequent_targets), len(vectors)) @ vectors
    )
    padded_vectors = np.pad(vectors, ((0, 1), (0, 0)))
    min_count = 1
    while min_count <= _TERMS_PER_BATCH:
        max_count = min(min_count + min_count // 4, _TERMS_PER_BATCH)
        bucket = np.flatnonzero((counts >= min_count) & (counts <= max_count))
        row_indices = to_padded_matrix(
            rows, offsets[bucket], offsets[bucket + 1], max_count, len(vectors)
        )
        total[bucket] += _sum_rows(padded_vectors, row_indices)
        min_count = max_count + 1


def _sum_over_texts(
    table: DataFrame,
    accumulate: Callable[[WordHasher, pa.Array, np.ndarray], None],
    width: int,
    kind: pa.DataType,
) -> np.ndarray:
    """Aggregate all texts into a `NUM_FEATURES` by `width` matrix.

    `accumulate` adds each chunk of texts to a per-partition matrix, and these are then summed.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        matrix = np.zeros((NUM_FEATURES, width), kind.to_pandas_dtype())
        for batch in batches:
            for rows in iter_text_chunks(batch["text"]):
                accumulate(hasher, batch["text"][rows], matrix)
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            {"place": nonzero_rows, "terms": to_list_array(matrix[nonzero_rows])}
        )

    texts_df = table.select(sanitize_text("text").alias("text"))
    sum_exprs = ", ".join(f"sum(terms[{i}])" for i in range(width))
    partial_sums_df = map_batches(
        texts_df, sum_partition, f"place bigint, terms array<{kind}>"
    )
    totals_df = partial_sums_df.groupBy("place").agg(
        expr(f"array({sum_exprs})::array<{kind}> AS terms")
    )
    total = np.zeros((NUM_FEATURES, width), kind.to_pandas_dtype())
    for batch in totals_df.toArrow().to_batches():
        total[batch["place"].to_numpy()] = to_matrix(batch["terms"], width)
    return total
