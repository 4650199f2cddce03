"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tundish.llm.batches import strings_to_buffers, buffers_to_strings, sizes_to_offsets


def build_word_byte_table(ascii_characters: str) -> bytes:
    """Build a lookup table marking ``ascii_characters`` and all non-ASCII bytes as word bytes."""
    return bytes(code > 127 or chr(code) in ascii_characters for code in range(256))


NOT_SPACE = build_word_byte_table(
    "".join(c for c in map(chr, range(128)) if c not in string.whitespace)
)
ALPHANUMERIC = build_word_byte_table(string.ascii_letters + string.digits)


class TokenizedTexts:
    """Texts split into words, indexed across the batch. Text ``i`` starts at word ``bounds[i]``."""

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NOT_SPACE) -> None:
        self.data, self.offsets = strings_to_buffers(texts)
        is_word_byte = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spellings(self) -> pa.Array:
        """Return the raw bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return buffers_to_strings(self.data, offsets).take(
            np.arange(0, 2 * len(self), 2)
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their codes and the batch vocabulary."""
        encoded = self.spellings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        codes, vocabulary = self.coded()
        return hashes_of(vocabulary)[codes]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each ``[start, end)`` range, joined by single spaces."""
        all_words = pa.LargeListArray.from_arrays([0, len(self)], self.spellings())
        joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        return map(
            joined.__getitem__,
            map(slice, memoryview(offsets[starts]), memoryview(offsets[ends] - 1)),
        )


def hashes_of(byte_strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte string."""
    values = byte_strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
