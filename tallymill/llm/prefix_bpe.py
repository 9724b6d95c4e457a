"""Byte pair encoding (BPE) by dynamic programming over prefixes instead of iterative merging.

A token sequence is a valid encoding if and only if each adjacent pair re-encodes to the same two
tokens (van Antwerpen and Neubeck, 2024). Each prefix of a pre-tokenized piece therefore has one
valid last token: the one compatible with the last token of the prefix before it. The last-token
table determines the encoding of every prefix, and its entries remain valid when bytes are appended
or later bytes change.
"""

import base64
import math
import struct
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

from tallymill.llm.pieces import LOOKAHEAD, pretokenize, splitter
from tallymill.llm.token_ids import TokenCache

_PIECE_CACHE_SIZE = 1 << 18
_PAIR_CACHE_SIZE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64 token and its rank (also its token ID) per line."""
    with open(path, "rb") as lines:
        entries = filter(None, map(bytes.split, lines))
        return {base64.b64decode(token): int(rank) for token, rank in entries}


class ByteVocabulary:
    """Byte-level BPE vocabulary. Merges apply lowest rank first, and leftmost first on ties."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        max_length = max(map(len, ranks))
        # Try likely lengths first: the next prefix usually ends in the current token extended by
        # one byte, or else in a shorter token.
        self._lengths_after = [
            [*range(length + 1, 0, -1), *range(length + 2, max_length + 1)]
            for length in range(max_length + 1)
        ]
        self._pieces = TokenCache(_PIECE_CACHE_SIZE)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._may_follow)
        self._history = lru_cache(None)(self._history)

    def __reduce__(self):
        return ByteVocabulary, (self.ranks,)

    def encode(self, text: str) -> bytes:
        """Encode text as token IDs packed into little-endian unsigned 32-bit integers."""
        get_cached = self._pieces.get
        pieces = pretokenize(text)
        return b"".join([get_cached(piece) or self._learn(piece) for piece in pieces])

    def last_tokens(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Return the last token ID of every non-empty prefix, resuming from ``prefix_table``."""
        table = list(prefix_table)
        get_rank = self.ranks.get
        may_follow = self._may_follow
        length = len(self.tokens[table[-1]]) if table else 0
        for end in range(len(table) + 1, len(piece) + 1):
            for length in self._lengths_after[length]:
                start = end - length
                token = get_rank(piece[start:end])
                if token is not None and may_follow(
                    table[start - 1] if start else None, token
                ):
                    table.append(token)
                    break
        return table

    def ids_from(self, piece: bytes, table: Sequence[int]) -> list[int]:
        """Backtrack through the last-token table to recover a piece's token IDs.

        A piece that is already in the vocabulary is returned as a single token.
        """
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, end = [], len(piece)
        while end:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _learn(self, piece: str) -> bytes:
        content = piece.encode()
        ids = self.ids_from(content, self.last_tokens(content))
        return self._pieces.keep(piece, struct.pack(f"<{len(ids)}I", *ids))

    def _history(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return a token's merge history as (rank, first part, last part) before each merge."""
        parts = [bytes([byte]) for byte in self.tokens[token]]
        steps = []
        while True:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            steps.append(
                (min_rank := min(ranks, default=math.inf), parts[0], parts[-1])
            )
            if min_rank == math.inf:
                return steps
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _may_follow(self, prev_token: int | None, token: int) -> bool:
        """Return whether BPE produces both adjacent tokens with no merge across their boundary."""
        if self._history(token)[-1][1] != self.tokens[token]:
            return False
        if prev_token is None:
            return True
        left_steps = iter(self._history(prev_token))
        right_steps = iter(self._history(token))
        (left_rank, _, left), (right_rank, right, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self.ranks.get(left + right, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, left = next(left_steps)
            else:
                right_rank, right, _ = next(right_steps)


class EditableText:
    """Text buffer that caches last-token tables so an edit re-encodes only nearby pieces."""

    def __init__(self, vocabulary: ByteVocabulary, text: str = ""):
        self.vocabulary, self.text = vocabulary, ""
        self._bounds: list[int] = [0]
        self._pieces: list[tuple[bytes, list[int]]] = []
        self.append(text)

    def ids(self) -> list[int]:
        """Return the token IDs of the current text, identical to encoding it from scratch."""
        return [
            token
            for piece in self._pieces
            for token in self.vocabulary.ids_from(*piece)
        ]

    def append(self, suffix: str) -> None:
        """Append ``suffix`` to the text."""
        self.replace(len(self.text), len(self.text), suffix)

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace a range of code points, clamping the range to the text bounds."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        self.text = self.text[:start] + replacement + self.text[end:]
        delta = len(replacement) - (end - start)

        first = max(bisect_left(self._bounds, start - LOOKAHEAD) - 1, 0)
        tail_idx, pieces, bounds = len(self._pieces), [], []
        for match in splitter().finditer(self.text, self._bounds[first]):
            pieces.append(self._with_table(match[0].encode(), first + len(pieces)))
            bounds.append(match.end())
            # Once a boundary after the edit aligns with an old one, later pieces are unchanged.
            old_end = match.end() - delta
            if (
                old_end >= end
                and self._bounds[i := bisect_left(self._bounds, old_end)] == old_end
            ):
                tail_idx = i
                break
        self._pieces[first:tail_idx] = pieces
        self._bounds[first + 1 :] = bounds + [
            pos + delta for pos in self._bounds[tail_idx + 1 :]
        ]

    def _with_table(self, piece: bytes, idx: int) -> tuple[bytes, list[int]]:
        """Return a piece and its table, reusing the prefix shared with the old piece at ``idx``."""
        old_piece, table = self._pieces[idx] if idx < len(self._pieces) else (b"", [])
        prefix_length = len(commonprefix([old_piece, piece]))
        return piece, self.vocabulary.last_tokens(piece, table[:prefix_length])
