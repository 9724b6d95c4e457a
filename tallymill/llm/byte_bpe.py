"""Shuffle-free byte-level BPE encoding and decoding.

Token ids match tiktoken's for the same ranks, without special tokens. The vocabulary is broadcast
once, and each worker caches the pieces it has encoded.

All functions treat null text as empty, preserve duplicate rows, drop the input column, and
overwrite any existing column that has the same name as an output column.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallymill.llm.arrays import to_list_array, lengths_to_offsets
from tallymill.llm.prefix_bpe import ByteVocabulary, EditableText, read_ranks
from tallymill.llm.tasks import annotate, to_strings
from tallymill.llm.token_ids import PACKED_ID_DTYPE, build_id_column, id_column_type


def encode(
    docs_df: DataFrame,
    rank_file: str,
    text_column: str = "text",
    *,
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize the text column into ``n_tokens`` and ``token_ids``.

    Args:
        packed: pack the ids as little-endian unsigned 32-bit integers instead of using an array.
        decode_again: also decode the ids in the same pass, into the binary column ``decoded``.
    """
    vocab_broadcast = _broadcast_vocabulary(docs_df, rank_file)

    def encode_batch(texts: pa.Array) -> list:
        encoded = list(map(vocab_broadcast.value.encode, to_strings(texts)))
        counts = [len(ids) // PACKED_ID_DTYPE.itemsize for ids in encoded]
        ids = np.frombuffer(b"".join(encoded), PACKED_ID_DTYPE)
        offsets = lengths_to_offsets(counts)
        decoded = (
            [_decode_token_ids(vocab_broadcast.value, to_list_array(ids, offsets))]
            if decode_again
            else []
        )
        return [counts, build_id_column(ids, offsets, packed), *decoded]

    output_schema = f"n_tokens BIGINT, token_ids {id_column_type(packed)}"
    output_schema += ", decoded BINARY" if decode_again else ""
    return annotate(
        docs_df, {text_column: "STRING"}, encode_batch, output_schema, consume=True
    )


def decode(df: DataFrame, rank_file: str, ids_column: str = "token_ids") -> DataFrame:
    """Decode token id arrays into the binary column ``decoded``; cast it to get a string.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    vocab_broadcast = _broadcast_vocabulary(df, rank_file)
    return annotate(
        df,
        {ids_column: "ARRAY<BIGINT>"},
        lambda id_lists: [_decode_token_ids(vocab_broadcast.value, id_lists)],
        "decoded BINARY",
        consume=True,
    )


def encode_revisions(
    docs_df: DataFrame,
    rank_file: str,
    text_column: str = "text",
    edits_column: str = "edits",
) -> DataFrame:
    """Apply a text's edits in order and return the token ids after each one as ``revision_ids``.

    An edit is a struct of start, end (code points, clamped to the text) and replacement. A null
    start appends, a null end inserts, and a null replacement deletes. The text is encoded once;
    each edit re-encodes only the affected pieces.
    """
    vocab_broadcast = _broadcast_vocabulary(docs_df, rank_file)

    def encode_edits(
        original_text: str, edits: list[dict | None] | None
    ) -> list[list[int]]:
        editable = EditableText(vocab_broadcast.value, original_text)
        revision_ids = []
        for edit in edits or []:
            start, end, replacement = edit.values() if edit else (None, None, None)
            start = len(editable.text) if start is None else start
            editable.replace(start, start if end is None else end, replacement or "")
            revision_ids.append(editable.ids())
        return revision_ids

    return annotate(
        docs_df,
        {
            text_column: "STRING",
            edits_column: "ARRAY<STRUCT<start: BIGINT, end: BIGINT, replacement: STRING>>",
        },
        lambda texts, edit_lists: [
            list(map(encode_edits, to_strings(texts), edit_lists.to_pylist()))
        ],
        "revision_ids ARRAY<ARRAY<INT>>",
        consume=True,
    )


def _broadcast_vocabulary(df: DataFrame, rank_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(ByteVocabulary(read_ranks(rank_file)))


@lru_cache(maxsize=1)
def _build_decode_table(vocabulary: ByteVocabulary) -> pa.Array:
    """Build an id-to-bytes lookup table with a trailing null entry for unknown ids."""
    return pa.array(
        map(vocabulary.tokens.get, range(max(vocabulary.tokens) + 2)), pa.binary()
    )


def _decode_token_ids(vocabulary: ByteVocabulary, id_lists: pa.ListArray) -> pa.Array:
    decode_table = _build_decode_table(vocabulary)
    unknown_id = len(decode_table) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = decode_table.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return pc.if_else(
        id_lists.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
    )
