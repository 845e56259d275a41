"""Tokenize texts with the `tokenizers` library, caching the token ids of each distinct word."""

import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from newsflow.llm.arrays import lengths_to_offsets, concat_ranges
from newsflow.llm.texts import to_utf8_buffer

ID_TYPE = np.dtype("<u4")
ENCODING_CHUNK_BYTES = 4 * 1024**2

_REMEMBERED_FRAGMENTS = 2**18
# Latin, Greek and Cyrillic letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# Covers every kind of split point, in contexts where some tokenizers would merge across it.
_PROBE_TEXT = "It's a  test.\n\nOf words,\n then (more)!\nx-ray café 12 a_b don't \t a1.\r\n Été \n"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `folder`, which defaults to `TOKENIZER_DIR`.

    Operators serialize the definition with their tasks, so executors don't need the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class TextEncoder:
    """Caching encoder that matches the tokenizer's output, without adding special tokens.

    Most tokenizers never merge across word boundaries, so texts are split into fragments at those
    boundaries and only uncached fragments are tokenized, which is several times faster. Splitting
    is disabled for tokenizers that fail a probe check and for texts containing a special token.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special_strings = [token.content for token in added_tokens]
        self._spelling = _spelling(self._tokenizer)
        letters = "".join(
            letter for letter in _LETTERS if ord(letter) in self._spelling
        )
        self._plain_word = re.compile(f" ?[a{letters}]+")
        self._fragments = pa.array([], pa.large_string())
        self._ids = np.empty(0, ID_TYPE)
        self._offsets = lengths_to_offsets([])

        self._may_cut = True
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != self._encode_whole(
            _PROBE_TEXT
        ):
            self._may_cut, self._fragments = False, self._fragments[:0]

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets, ending each text with `end_id` if set."""
        data, text_offsets = to_utf8_buffer(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        cache_indices = self._look_up(
            pa.Array.from_buffers(pa.large_string(), len(split_offsets) - 1, buffers)
        )

        starts = self._offsets.take(cache_indices)
        lengths = self._offsets[1:].take(cache_indices) - starts
        ids = self._ids.take(concat_ranges(starts, lengths))
        offsets = lengths_to_offsets(lengths)[split_offsets.searchsorted(text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_split_point[2:-1] = _is_word_boundary(data[:-2], data[1:-1], data[2:])
            for special_token in self._special_strings:
                for row in np.flatnonzero(
                    pc.match_substring_regex(texts, re.escape(special_token))
                ):
                    is_split_point[text_offsets[row] : text_offsets[row + 1]] = False
        is_split_point[text_offsets] = True
        return np.flatnonzero(is_split_point)

    def _look_up(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each fragment, encoding and caching any misses.

        Common words tend to appear early, so the cache is bounded by evicting the newest entries.
        """
        byte_lengths = pc.binary_length(
            self._fragments[:_REMEMBERED_FRAGMENTS]
        ).to_numpy()
        num_cached = int(byte_lengths.cumsum().searchsorted(2 * ENCODING_CHUNK_BYTES))
        dict_encoded = pa.concat_arrays(
            [self._fragments[:num_cached], fragments]
        ).dictionary_encode()
        self._fragments = dict_encoded.dictionary

        ids = array("I", self._ids[: self._offsets[num_cached]].tobytes())
        end_offsets = array("q")
        for fragment in self._fragments[num_cached:].to_numpy(zero_copy_only=False):
            ids.fromlist(self._encode_fragment(fragment))
            end_offsets.append(len(ids))
        self._ids = np.asarray(ids, ID_TYPE)
        self._offsets = np.concatenate([self._offsets[: num_cached + 1], end_offsets])
        return dict_encoded.indices[num_cached:].to_numpy()

    def _encode_fragment(self, fragment: str) -> list[int]:
        """Encode a fragment. Plain words go directly to the model to skip alignment tracking."""
        if self._may_cut and self._plain_word.fullmatch(fragment):
            return [
                token.id
                for token in self._model.tokenize(fragment.translate(self._spelling))
            ]
        return self._encode_whole(fragment)

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from characters to their normalized, pre-tokenized form.

    The table covers a leading space and every letter that does not split a word.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    parts_by_code = {ord(letter): pre_tokenize(f"a{letter}a") for letter in _LETTERS}
    char_map = {
        code: parts[0][1:-1] for code, parts in parts_by_code.items() if len(parts) == 1
    }
    return char_map | {ord(" "): "".join(pre_tokenize(" a"))[:-1]}


def _is_word_boundary(
    second_last: np.ndarray, last: np.ndarray, next_byte: np.ndarray
) -> np.ndarray:
    """Return a mask of the word boundaries between `last` and `next_byte`.

    A boundary lies between an ASCII letter and an ASCII non-letter, at the start of whitespace,
    or after a single newline.
    """

    def is_letter(byte: np.ndarray) -> np.ndarray:
        return (byte | 0x20) - ord("a") < 26

    def is_visible(byte: np.ndarray) -> np.ndarray:
        return (byte > 0x20) & (byte < 0x7F)

    def is_visible_lead_byte(byte: np.ndarray) -> np.ndarray:
        """Match lead bytes of two-byte UTF-8 characters from U+00C0 on; none is whitespace."""
        return (byte >= 0xC3) & (byte <= 0xDF)

    next_is_space = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    next_is_visible = is_visible(next_byte) | is_visible_lead_byte(next_byte)
    return (
        (is_letter(last) & ~is_letter(next_byte) & (next_byte < 0x80))
        | ((is_visible(last) | is_visible_lead_byte(second_last)) & next_is_space)
        | (is_visible(second_last) & (last == ord("\n")) & next_is_visible)
    )
