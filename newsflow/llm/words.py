"""Vectorized word hashing for batches of texts, without creating a Python object per word."""

import sys
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from newsflow.llm.arrays import lengths_to_offsets

_SLICE_CHARACTERS = 2**16
# Scripts written without spaces, and emoji, start here. Each such character counts as a word.
_FIRST_UNSPACED_CODE_POINT = 0x2E80
_HASH_BASE = 0x9E3779B97F4A7C15


class WordHasher:
    """Computes 64-bit hashes of lowercased runs of letters, marks and digits.

    Each word is hashed in full, along with one prefix per length in `prefixes` and one suffix per
    length in `suffixes`. It uses a polynomial rolling hash, so after one cumulative sum over the
    text, any substring's hash can be derived from the difference of two values.
    """

    def __init__(self, prefixes: Sequence[int] = (), suffixes: Sequence[int] = ()):
        self._prefixes = prefixes
        self._suffixes = suffixes
        self._folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._folded[: 2**16] = [
            (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in "LMN"
                else 0
            )
            for character in map(chr, range(2**16))
        ]
        self._powers, self._inverses = (
            np.cumprod(np.full(_SLICE_CHARACTERS, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def __call__(
        self, texts: pa.Array, reduce_fn: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `reduce_fn` result for every word, and each text's offset into the results.

        `reduce_fn` receives a chunk of hashes, with one row per form (full word, prefix or suffix)
        and one column per word, and returns one entry per word. This avoids holding all hashes of
        a long text in memory.
        """
        strings = texts.to_pylist()
        joined = " ".join(strings) + " "
        values, positions, offset = [], [], 0
        while offset < len(joined):
            chunk = joined[offset : offset + _SLICE_CHARACTERS]
            code_points = self._folded.take(
                np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            )
            starts, ends = _find_word_boundaries(code_points)
            consumed = len(chunk)
            if len(starts) and ends[-1] == consumed and starts[-1] > 0:
                consumed = int(starts[-1])
                starts = starts[:-1]
                ends = ends[:-1]
            values.append(reduce_fn(self._hashes(code_points, starts, ends)))
            positions.append(starts + offset)
            offset += consumed
        text_starts = lengths_to_offsets([len(string) + 1 for string in strings])
        return np.concatenate(values), np.concatenate(positions).searchsorted(
            text_starts
        )

    def _hashes(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers[: len(code_points)], out=prefix_sums[1:])
        spans = [
            (starts, ends),
            *((starts, np.minimum(starts + length, ends)) for length in self._prefixes),
            *((np.maximum(ends - length, starts), ends) for length in self._suffixes),
        ]
        hashes = np.stack(
            [
                (prefix_sums[end] - prefix_sums[start]) * self._inverses[start]
                for start, end in spans
            ]
        )
        hashes += np.arange(len(spans), dtype=np.uint64)[:, None] << np.uint64(40)
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(_HASH_BASE)
        hashes ^= hashes >> np.uint64(32)
        return hashes


def _find_word_boundaries(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_word_char = code_points != 0
    is_spaced_script = is_word_char & (code_points < _FIRST_UNSPACED_CODE_POINT)
    is_boundary = np.concatenate(
        [[True], ~(is_spaced_script[:-1] & is_spaced_script[1:]), [True]]
    )
    return (
        np.flatnonzero(is_word_char & is_boundary[:-1]),
        np.flatnonzero(is_word_char & is_boundary[1:]) + 1,
    )
