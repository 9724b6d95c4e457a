"""Helpers for byte spans in UTF-8 text: code point offset conversion and span replacement."""

from collections.abc import Iterable

import numpy as np


def to_code_point_offsets(text: bytes, byte_offsets) -> list:
    """Convert ``byte_offsets``, a list of any shape, to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    byte_offsets = np.asarray(byte_offsets, np.int64)
    return (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).tolist()


def replace_spans(
    text: bytes, spans: Iterable[tuple[int, int]], replacement: bytes
) -> bytes:
    """Replace each span with ``replacement``, merging overlapping spans."""
    segments, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])
