"""Shared helpers for token operators: vocabulary paths, id column formats and a token cache."""

import os

import numpy as np
import pyarrow as pa

from tallymill.llm.arrays import to_binary_array, to_list_array

PACKED_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_KEY_LENGTH = 64


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(directory, filename)


def id_column_type(packed: bool) -> str:
    """Return the SQL type for token ids: binary (little-endian uint32) if ``packed``, else array."""
    return "BINARY" if packed else "ARRAY<INT>"


def build_id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build a column of type ``id_column_type(packed)`` from flat ids and per-text offsets."""
    if packed:
        return to_binary_array(ids.astype(PACKED_ID_DTYPE), offsets)
    return to_list_array(ids.astype(np.int32), offsets)


class TokenCache(dict):
    """Cache of token ids for short text fragments, limited to ``capacity`` entries.

    When full, it evicts the newer half, since frequent fragments tend to be seen early.
    """

    def __init__(self, capacity: int):
        super().__init__()
        self.capacity = capacity

    def keep(self, fragment: str | bytes, ids: bytes) -> bytes:
        """Cache ``ids`` unless ``fragment`` exceeds the key length limit, and return them."""
        if len(fragment) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self.capacity:
                while len(self) > self.capacity // 2:
                    self.popitem()
            self[fragment] = ids
        return ids
