"""Vectorized word tokenization on UTF-8 bytes."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import GOLDEN_RATIO, mix64, lengths_to_offsets, concat_ranges
from tallymill.llm.tasks import to_utf8_bytes

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_separator_table(is_separator: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that maps ASCII separators to spaces."""
    ascii_table = bytes(
        _SPACE if is_separator(bytes([byte])) else byte for byte in range(128)
    )
    return ascii_table + bytes(range(128, 256))


SPLIT_ON_WHITESPACE_CASED = _build_separator_table(bytes.isspace)
# These tables also lowercase A-Z.
SPLIT_ON_WHITESPACE = SPLIT_ON_WHITESPACE_CASED.lower()
SPLIT_ON_ASCII_SYMBOLS = _build_separator_table(lambda byte: not byte.isalnum()).lower()
SPLIT_ON_ASCII_NON_LETTERS = _build_separator_table(
    lambda byte: not byte.isalpha()
).lower()


def concat_texts(texts: pa.Array, terminator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the bytes and offsets."""
    encoded_texts = to_utf8_bytes(texts)
    lengths = [len(text) + len(terminator) for text in encoded_texts]
    return terminator.join([*encoded_texts, b""]), lengths_to_offsets(lengths)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words stored as byte ranges in one normalized buffer."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts using one of the ``SPLIT_ON_*`` tables. Null texts produce no words."""
        content, byte_offsets = concat_texts(texts, b" ")
        # Pad the buffer so an 8-byte read from any position in a word stays in bounds.
        data = np.frombuffer(content.translate(translation_table) + b" " * 8, np.uint8)
        boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        buffers = [
            lengths_to_offsets(self.ends - self.starts),
            self.data[self.data != _SPACE],
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        windows = self._octets()
        lengths = self.ends - self.starts
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunks = windows[self.starts[word_idx] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        chunk_hashes = mix64(
            mix64(chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO
        )
        hashes[long_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO

    def stem_hashes(self, length: int) -> np.ndarray:
        """Return the hash of each word truncated to ``length`` bytes (at most 8)."""
        lengths = np.minimum(self.ends - self.starts, length)
        stems = self._octets()[self.starts] & _LOW_BYTE_MASKS[lengths]
        return mix64(stems) + lengths.astype(np.uint64) * GOLDEN_RATIO

    def padded_hashes(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes with ``padding`` zeros after each text, and each text's start index.

        A window of up to ``padding + 1`` values starting at a word never overlaps the next text.
        """
        text_starts = self.offsets[:-1] + padding * np.arange(len(self.counts))
        padded = np.zeros(len(self.starts) + padding * len(text_starts), np.uint64)
        padded[concat_ranges(text_starts, self.counts)] = self.hashes()
        return padded, text_starts

    def _octets(self) -> np.ndarray:
        """Return a view of the buffer's sliding 8-byte windows as little-endian uint64 values."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
