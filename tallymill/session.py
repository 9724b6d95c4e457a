"""Helpers for creating a Spark session and reading or temporarily overriding its config."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Maps (session, config key) to the original value followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str = "tallymill",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, deferring unspecified settings to ``spark-submit``.

    The library requires no specific config and also works with any existing session.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the context.

    Contexts in different threads may exit in any order; the last one restores the original value.
    """
    token = object()
    with _overrides_lock:
        values = _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})
        spark.conf.set(key, value)
        values[token] = value
    try:
        yield
    finally:
        with _overrides_lock:
            del values[token]
            *previous, current = values.values()
            if not previous:
                del _overrides[spark, key]
            if current is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, current)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    An action's final stages rarely saturate a cluster, so submitting all actions at once improves
    utilization. Each inherits the caller's job group, so cancelling the group cancels them all.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
