"""Path utilities for Hadoop-compatible file systems, and scratch space shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import overridden

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def make_unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, valid as both a folder name and a SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that the catalog does not resolve it itself."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


class OwnedFolder:
    """A uniquely named folder created by this run, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join_path(parent, make_unique_name(prefix))
        self._file_system, self._located = _locate(spark, self.path)
        self._file_system.mkdirs(self._located)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._located, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._located)


# Scratch folders created so far in the innermost ``scratch_released`` context.
_pending_cleanup: ContextVar[list[OwnedFolder]] = ContextVar("to_release")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_folder = tempfile.mkdtemp(prefix="tallymill-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the application exits.

    A local session without the setting gets a temporary folder; a cluster without it is an error.
    """
    folder = OwnedFolder(spark, _get_checkpoint_folder(spark), "tallymill")
    folder.remove_at_exit()
    return folder


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path for intermediate files in a folder from ``create_scratch_folder``.

    Only that folder is deleted, at application exit or when a ``scratch_released`` context ends.
    """
    folder = create_scratch_folder(spark)
    _pending_cleanup.get([]).append(folder)
    return join_path(folder.path, name)


@contextmanager
def scratch_released() -> Iterator[None]:
    """Delete scratch folders created in this context when it ends, not at application exit.

    Can also decorate a job whose result is read from its output rather than from scratch space.
    """
    folders: list[OwnedFolder] = []
    token = _pending_cleanup.set(folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = create_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator so that only its materialized result remains in scratch space.

    Intermediate tables are deleted when the operator finishes, and each step's shuffle files as
    soon as that step is written.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = create_scratch_path(spark, "result")
        with scratch_released(), overridden(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            result_df = operator(rows, *args, **kwargs)
            result_df.write.parquet(path)
        return spark.read.schema(result_df.schema).parquet(path)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context and unpersist on exit, even on failure.

    The cache is populated eagerly so that concurrent actions do not each compute it.
    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
