"""Sources, triggers and sinks shared by the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallymill.sources.formats import write_files
from tallymill.sources.lines import (
    NUMBERED_LINE_COLUMNS,
    Parser,
    number_lines,
    with_source_metadata,
    read_text,
)
from tallymill.storage import join_path, scratch_released

TRIGGER_INTERVAL_SECONDS = 5.0

# By default, Spark silently skips files over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger every ``interval_seconds`` or, with ``drain``, process available data and stop."""

    interval_seconds: float = TRIGGER_INTERVAL_SECONDS
    drain: bool = False


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that ingests each file once, regardless of its modification time."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_lines(
    spark: SparkSession,
    source: str,
    kind: str = "text",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame with a ``line`` column. ``source`` depends on ``kind``:

    * ``text``: a landing folder for complete text files. Use ``numbered`` to add line numbers.
    * ``parquet``: a landing folder for files with ``file_name``, ``line_no`` and ``line`` columns.
    * ``socket``: the ``host:port`` of a TCP server. For testing only, as it is not replayable.
    """
    if kind == "socket":
        host, _, port = source.rpartition(":")
        return spark.readStream.load(format="socket", host=host, port=port).toDF("line")
    reader = create_file_stream_reader(spark, files_per_batch)
    if kind == "parquet":
        return reader.schema(NUMBERED_LINE_COLUMNS).parquet(source)
    if kind == "text":
        return with_source_metadata(read_text(reader, source))
    raise ValueError(f"A source of lines is text, parquet or socket, not {kind!r}.")


def numbered(batch: DataFrame, parse: Parser | None = None) -> DataFrame:
    """Apply ``parse`` to a ``stream_lines`` micro-batch, adding line numbers for text sources."""
    if "_split" in batch.columns:
        return number_lines(batch, parse)
    return parse(batch) if parse else batch


def start(
    writer: DataStreamWriter, output: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query with ``trigger``, checkpointing to ``<output>/checkpoint``."""
    if trigger.drain:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(1000 * trigger.interval_seconds)} milliseconds"
        )
    return writer.option("checkpointLocation", join_path(output, "checkpoint")).start()


def start_append_sink(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    name: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Transform each micro-batch and write it to ``<output>/<name>``, partitioned by ``batch_id``.

    A replayed batch overwrites its own partition, so no row-level deduplication is needed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_released():
            write_files(
                transform(batch), join_path(output, name, f"batch_id={batch_id}")
            )

    return start(stream_df.writeStream.foreachBatch(write_batch), output, trigger)
