"""Intermediate results. They live in the folder named by `spark.checkpoint.dir`, so they outlive any executor."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from threading import Lock
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from matinee.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ScratchScope(NamedTuple):
    folder: str
    cleanups: ExitStack


_current_scope: ContextVar[_ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)
# Number of active contexts that need each (session, setting) pair enabled.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = Lock()


def materialise(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to Parquet and reading it back.

    Spark then plans with the actual table size. A small result is broadcast when joined to the ratings, which avoids
    shuffling them, and a result that has grown, for example through `explode`, is not underestimated.
    """
    spark = frame.sparkSession
    path = make_scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope that cleans up shuffle files after each step, and its tables and broadcasts on exit.

    Yields a variant of `materialise` for results that must outlive the scope.
    """
    outer_context = copy_context()
    with ExitStack() as cleanups:
        folder = cleanups.enter_context(
            HadoopFileSystem(spark).temporary_folder(get_checkpoint_folder(spark))
        )
        cleanups.enter_context(_enable_setting(spark, SHUFFLE_CLEANUP_SETTING))
        cleanups.callback(
            _current_scope.reset, _current_scope.set(_ScratchScope(folder, cleanups))
        )
        yield lambda frame: outer_context.copy().run(materialise, frame)


def frees_scratch(job: Callable) -> Callable:
    """Wrap a job in `temporary_tables`. The job must take `Tables` first and publish any output it needs to keep."""

    @wraps(job)
    def wrapper(tables, *args, **kwargs):
        with temporary_tables(tables.spark):
            return job(tables, *args, **kwargs)

    return wrapper


def keeps_only_result(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a query in `temporary_tables`, materialising its result outside that scope. It must take a session first."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_tables(spark) as materialise_result:
            return materialise_result(query(spark, *args, **kwargs))

    return wrapper


def create_scoped_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value until the enclosing `temporary_tables` scope, if any, exits. Callers must check its size."""
    broadcast = spark.sparkContext.broadcast(value)
    if scope := _current_scope.get():
        scope.cleanups.callback(broadcast.destroy)
    return broadcast


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    scope = _current_scope.get()
    return f"{scope.folder if scope else get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="matinee-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


@contextmanager
def _enable_setting(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a setting until the last overlapping context exits. An explicitly configured value is left unchanged."""
    with _setting_ref_counts_lock:
        is_managed = (spark, setting) in _setting_ref_counts or spark.conf.get(
            setting, None
        ) is None
        if is_managed:
            spark.conf.set(setting, "true")
            _setting_ref_counts[spark, setting] += 1
    try:
        yield
    finally:
        if is_managed:
            with _setting_ref_counts_lock:
                _setting_ref_counts[spark, setting] -= 1
                if not _setting_ref_counts[spark, setting]:
                    del _setting_ref_counts[spark, setting]
                    spark.conf.unset(setting)
