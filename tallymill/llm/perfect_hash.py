"""A minimal perfect hash function over 128-bit digests (BBHash; Limasset et al., 2017).

Each level is a bit array in which a bit is set if exactly one key hashes to it. Colliding keys
move to the next level. A key's slot is the number of set bits before its own, so n keys map to
slots 0 to n - 1, at a cost of about 3.3 stored bits per key and 1.6 probes per lookup.
"""

import numpy as np

from tallymill.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2
_MAX_LEVELS = 100
_WORD = np.dtype("<u8")


class PerfectHash:
    """Maps the digests it was built from (rows of two 64-bit halves) to distinct slots."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self._level_words = level_words.astype(np.int64)
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """Build the hash function for the given digests, which must be distinct."""
        levels = []
        while len(digests):
            if len(levels) == _MAX_LEVELS:
                raise ValueError(
                    "The keys of a perfect hash function must be distinct."
                )
            n_bits = -(-_BITS_PER_KEY * len(digests) // 64) * 64
            positions = _bit_positions(digests, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(_WORD))
            digests = digests[~is_unique[positions]]
        return cls(
            np.array(list(map(len, levels))),
            np.concatenate([np.empty(0, _WORD), *levels]),
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "PerfectHash":
        """Deserialize a hash function written by ``to_bytes``."""
        serialized = np.frombuffer(content, _WORD)
        return cls(*np.split(serialized[1:], [int(serialized[0])]))

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: level count, level lengths, then bit arrays."""
        header = np.array([len(self._level_words), *self._level_words], _WORD)
        return header.tobytes() + self._words.tobytes()

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest. An unknown digest maps to -1 or to another key's slot."""
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        level_starts = lengths_to_offsets(self._level_words)
        for level, n_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            word, bit = np.divmod(
                _bit_positions(digests[pending], level, 64 * n_words), 64
            )
            word += level_starts[level]
            prefix_bits = self._words[word] << (63 - bit).astype(np.uint64)
            found = prefix_bits >> np.uint64(63) == 1
            ranks = self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
        return slots


def _bit_positions(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = mix64(mix64(digests[:, 0] + np.uint64(level)) + digests[:, 1])
    return (hashes % np.uint64(n_bits)).astype(np.int64)
