"""Sharded storage for raw token ids, sorted by key and indexed for constant-time document lookup.

A store is a directory containing:

* ``payload/<shard>.bin``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit
  otherwise. Concatenated, the shards hold all documents in ascending key order.
* ``index/<part>.hash``: a minimal perfect hash function over the keys of that index partition.
* ``index/<part>.slots``: each slot's key fingerprint, and the shard, offset and length of its ids.
  The index does not need the keys themselves, as the fingerprint check rejects unknown keys.
* ``keys``: a Parquet table of all keys, used for full scans.
* ``manifest.json``: the id type, the number of index partitions and each shard's start offset. It
  is written last, so its presence marks the store as complete.

Data files are written and read by Spark tasks; only per-shard counts are collected to the driver.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.arrays import lengths_to_offsets, run_offsets
from tallymill.llm.perfect_hash import PerfectHash
from tallymill.llm.raw_files import created, read_ranges, read_file_bytes
from tallymill.llm.tasks import prepare_tasks, slice_batches
from tallymill.llm.text_encoder import TextEncoder
from tallymill.llm.token_ids import build_id_column, id_column_type
from tallymill.operators.columns import named
from tallymill.operators.joins import lookup_join
from tallymill.session import get_shuffle_partitions
from tallymill.storage import (
    join_path,
    list_names,
    materialize,
    qualify_path,
    scratch_released,
)

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4"), ("offset", "<u8")]
)
_LOCATION_FIELDS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "shard BIGINT, offset BIGINT, n_tokens BIGINT"
_KEYS_PER_PART = 1_000_000
_IDS_PER_READ = 1 << 21


@dataclass(frozen=True)
class TokenStore:
    """Reader for a complete store. Duplicate keys are distinguished by a zero-based occurrence."""

    path: str
    id_type: str
    index_parts: int
    shard_starts: Sequence[int]
    _functions: dict[int, PerfectHash] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        """Open the store at a local path or URI."""
        return cls(
            path, **json.loads(read_file_bytes(join_path(path, "manifest.json")))
        )

    def get(self, key: int | str | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found.

        No Spark session is needed, so this can be used in a data loader. Hash functions are cached
        in memory at one byte per key; each call then reads one slot and one payload range.
        """
        digests = _hash_keys([key], [occurrence])
        matched_indices, slots = self._locate(
            int(_index_partition_ids(digests, self.index_parts)[0]), digests
        )
        if not len(matched_indices):
            return None
        shard, offset, n_tokens = (
            slots[name].astype(np.int64) for name in _LOCATION_FIELDS
        )
        return self._read(int(shard[0]), offset, n_tokens)

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``key`` and ``occurrence`` of every stored document."""
        return spark.read.parquet(join_path(self.path, "keys"))

    def fetch(self, keys_df: DataFrame, packed: bool = False) -> DataFrame:
        """Read the token ids for each distinct ``key`` and ``occurrence`` (0 if absent).

        The result has those two columns plus ``start`` (the token count of all earlier documents),
        ``n_tokens`` and ``token_ids``. Keys not in the store are dropped. Keys are shuffled by
        index partition for lookup, then locations are shuffled by shard and read in file order.
        """
        prepare_tasks(keys_df.sparkSession)
        occurrence = (
            F.col("occurrence") if "occurrence" in keys_df.columns else F.lit(0)
        )
        keys_df = keys_df.select(
            "key", occurrence.cast("long").alias("occurrence")
        ).distinct()
        key_schema = f"key {keys_df.dtypes[0][1]}, occurrence BIGINT"
        id_type = id_column_type(packed)

        def lookup_locations(
            partition_key: tuple[pa.Scalar], table: pa.Table
        ) -> pa.Table:
            matched_indices, slots = self._locate(
                partition_key[0].as_py(), _hash_row_keys(table)
            )
            key_columns = {
                name: table[name].take(matched_indices)
                for name in ("key", "occurrence")
            }
            return pa.table(
                key_columns
                | {name: slots[name].astype(np.int64) for name in _LOCATION_FIELDS}
            )

        def read_token_ids(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chain.from_iterable(map(_batch_locations, batches)):
                shard, offset, n_tokens = (
                    batch[name].to_numpy() for name in _LOCATION_FIELDS
                )
                ids = self._read(int(shard[0]), offset, n_tokens)
                yield (
                    batch.select(["key", "occurrence"])
                    .append_column(
                        "start", pa.array(self.shard_starts[shard[0]] + offset)
                    )
                    .append_column("n_tokens", batch["n_tokens"])
                    .append_column(
                        "token_ids",
                        build_id_column(ids, lengths_to_offsets(n_tokens), packed),
                    )
                )

        return (
            _with_index_partition(keys_df, self.index_parts)
            .groupBy("part")
            .applyInArrow(lookup_locations, f"{key_schema}, {_LOCATION_SCHEMA}")
            .repartition(len(self.shard_starts), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_token_ids,
                f"{key_schema}, start BIGINT, n_tokens BIGINT, token_ids {id_type}",
            )
        )

    def _locate(
        self, partition_id: int, digests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the digests found in an index partition, and their slot records."""
        if partition_id not in self._functions:
            serialized = read_file_bytes(_index_path(self.path, partition_id, "hash"))
            self._functions[partition_id] = PerfectHash.from_bytes(serialized)
        slot_ids = self._functions[partition_id].slots(digests)
        candidate_indices = np.argsort(slot_ids)[np.count_nonzero(slot_ids < 0) :]
        slot_file = _index_path(self.path, partition_id, "slots")
        slots = read_ranges(
            slot_file,
            _SLOT_DTYPE,
            slot_ids[candidate_indices],
            np.ones_like(candidate_indices),
        )
        is_match = slots["fingerprint"] == digests[candidate_indices, 0]
        return candidate_indices[is_match], slots[is_match]

    def _read(self, shard: int, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return read_ranges(
            _shard_path(self.path, shard), np.dtype(self.id_type), offsets, counts
        )


@scratch_released()
def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    shards: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> TokenStore:
    """Tokenize each text in full and write a store to ``path``, which must be new or empty.

    Keys are integers or strings. Every row is stored: null keys are valid and sort first, and
    duplicate keys get occurrence numbers 0, 1 and so on, in an order determined by their texts.
    Null texts are treated as empty, empty input gives an empty store, and other columns are
    ignored. Texts are shuffled once into ``shards`` range partitions, which defaults to the number
    of shuffle partitions.
    """
    spark = docs.sparkSession
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty.")
    prepare_tasks(spark)
    path = qualify_path(spark, path)
    shards = shards or get_shuffle_partitions(spark)
    texts_df = docs.select(
        named(key).alias("key"), named(text).cast("string").alias("text")
    )
    entries_df = materialize(
        _write_shards(texts_df, path, spark.sparkContext.broadcast(encoder), shards)
    )

    row_counts, token_counts = np.zeros((2, shards), np.int64)
    for shard, *counts in (
        entries_df.groupBy("shard").agg(F.count("*"), F.sum("n_tokens")).collect()
    ):
        row_counts[shard], token_counts[shard] = counts
    n_partitions = max(
        math.ceil(row_counts.sum() / _KEYS_PER_PART),
        int(np.count_nonzero(row_counts)),
        1,
    )
    _write_index(_with_occurrence_numbers(entries_df, row_counts), path, n_partitions)

    manifest = {
        "id_type": encoder.id_type.str,
        "index_parts": n_partitions,
        "shard_starts": lengths_to_offsets(token_counts)[:-1].tolist(),
    }
    with created(join_path(path, "manifest.json")) as stream:
        stream.write(json.dumps(manifest).encode())
    return TokenStore.open(path)


def _write_shards(
    df: DataFrame, path: str, encoder: Broadcast, shards: int
) -> DataFrame:
    """Write the payload files and return each row's key, row number in its shard, and location."""

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        rows_written = 0
        tokens_written = 0
        with created(_shard_path(path, shard)) as stream:
            for batch in slice_batches(batches, "text", max_bytes=2 << 20):
                payloads = encoder.value.payloads(batch["text"])
                stream.write(b"".join(payloads))
                counts = (
                    np.array(list(map(len, payloads))) // encoder.value.id_type.itemsize
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        "place": rows_written + np.arange(len(counts)),
                        "shard": np.full(len(counts), shard),
                        "offset": tokens_written + lengths_to_offsets(counts)[:-1],
                        "n_tokens": counts,
                    }
                )
                rows_written, tokens_written = (
                    rows_written + len(counts),
                    tokens_written + counts.sum(),
                )

    # The two tiebreakers let a skewed key span range partitions, even if its rows are identical.
    sort_columns = ["key", "variant", "origin"]
    return (
        df.withColumns(
            {"variant": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(shards, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            write_shard, f"key {df.dtypes[0][1]}, place BIGINT, {_LOCATION_SCHEMA}"
        )
    )


def _with_occurrence_numbers(
    entries_df: DataFrame, row_counts: np.ndarray
) -> DataFrame:
    """Add ``occurrence``, the offset from each key's first row. A key's rows are contiguous."""
    shard_offsets = {
        "shard": np.arange(len(row_counts)),
        "earlier": lengths_to_offsets(row_counts)[:-1],
    }
    with_offsets_df = lookup_join(
        entries_df,
        entries_df.sparkSession.createDataFrame(pa.table(shard_offsets)),
        ["shard"],
    )
    row_number = F.col("earlier") + F.col("place")
    duplicate_keys_df = (
        with_offsets_df.groupBy("key")
        .agg(F.min(row_number).alias("first"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    return lookup_join(
        with_offsets_df, materialize(duplicate_keys_df), ["key"], match_nulls=True
    ).select(
        "key",
        F.coalesce(row_number - F.col("first"), F.lit(0)).alias("occurrence"),
        *_LOCATION_FIELDS,
    )


def _write_index(entries_df: DataFrame, path: str, n_partitions: int) -> None:
    """Write the keys table and the files for every index partition, including empty ones."""

    def write_partition(
        partition_key: tuple[pa.Scalar], table: pa.Table, _: pa.Table
    ) -> pa.Table:
        digests = _hash_row_keys(table)
        perfect_hash = PerfectHash.build(digests)
        slot_ids = perfect_hash.slots(digests)
        slots = np.empty(len(digests), _SLOT_DTYPE)
        slots["fingerprint"][slot_ids] = digests[:, 0]
        for name in _LOCATION_FIELDS:
            slots[name][slot_ids] = table[name].to_numpy()
        for extension, content in (
            ("hash", perfect_hash.to_bytes()),
            ("slots", slots.tobytes()),
        ):
            with created(
                _index_path(path, partition_key[0].as_py(), extension)
            ) as stream:
                stream.write(content)
        return table.select(["key", "occurrence"])

    (
        _with_index_partition(entries_df, n_partitions)
        .groupBy("part")
        .cogroup(
            entries_df.sparkSession.range(n_partitions).toDF("part").groupBy("part")
        )
        .applyInArrow(
            write_partition, f"key {entries_df.dtypes[0][1]}, occurrence BIGINT"
        )
        .write.parquet(join_path(path, "keys"))
    )


def _with_index_partition(df: DataFrame, n_partitions: int) -> DataFrame:
    def assign_partitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "part",
                pa.array(_index_partition_ids(_hash_row_keys(batch), n_partitions)),
            )

    return df.mapInArrow(assign_partitions, f"{df.schema.toDDL()}, part BIGINT")


def _batch_locations(located: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted locations into single-shard batches with a bounded token count."""
    chunk_ids = np.cumsum(located["n_tokens"].to_numpy()) // _IDS_PER_READ
    bounds = np.union1d(
        run_offsets(chunk_ids), run_offsets(located["shard"].to_numpy())
    ).tolist()
    return (located[start:end] for start, end in zip(bounds, bounds[1:]))


def _hash_row_keys(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _hash_keys(table["key"].to_pylist(), table["occurrence"].to_pylist())


def _hash_keys(keys: Sequence, occurrences: Sequence[int]) -> np.ndarray:
    """Return the XXH3-128 digest of each JSON-encoded ``[key, occurrence]`` as two uint64s."""
    digests = (
        xxhash.xxh3_128_digest(json.dumps(pair).encode())
        for pair in zip(keys, occurrences)
    )
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _index_partition_ids(digests: np.ndarray, n_partitions: int) -> np.ndarray:
    return (digests[:, 1] % np.uint64(n_partitions)).astype(np.int64)


def _shard_path(path: str, shard: int) -> str:
    return join_path(path, "payload", f"{shard:07}.bin")


def _index_path(path: str, partition_id: int, extension: str) -> str:
    return join_path(path, "index", f"{partition_id:07}.{extension}")
