"""Scratch space on the cluster's shared storage, which survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from itertools import count

from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from resow.session import changed_setting
from resow.storage.files import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]

_checkpoint_dir_lock = threading.Lock()


def scratch_dir(spark: SparkSession) -> str:
    """This application's own folder below the session's ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    with _checkpoint_dir_lock:
        _ensure_checkpoint_dir(
            spark.sparkContext, spark.conf.get(CHECKPOINT_SETTING, None)
        )
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the scratch directory."""
    return f"{scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a reliable checkpoint for downstream steps to reuse."""
    scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a Parquet table in the scratch directory.

    Unlike a checkpoint, Parquet is compact and supports column pruning in downstream steps.
    """
    return _written(rows, new_scratch_dir(rows.sparkSession, "table"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``staged`` whose tables are deleted on exit.

    Inside the context, Spark also cleans up each step's shuffle files as soon as it completes.
    A multi-step job then needs disk space only for its largest step, not for all steps combined.
    """
    table_ids = count()
    with (
        temporary_folder(spark, scratch_dir(spark)) as folder,
        changed_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"),
    ):
        yield lambda rows: _written(rows, (folder / str(next(table_ids))).path)


@contextmanager
def temporary_caches() -> Iterator[Stage]:
    """Yield a function that lazily persists DataFrames to executor disk; unpersist them on exit.

    The cache copies arrays as raw bytes, whereas Parquet would encode every element. Partitions
    on a lost executor are recomputed.
    """
    with ExitStack() as exit_stack:

        def persist_to_disk(rows: DataFrame) -> DataFrame:
            exit_stack.callback(rows.unpersist, blocking=True)
            return rows.persist(StorageLevel.DISK_ONLY)

        yield persist_to_disk


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _ensure_checkpoint_dir(context: SparkContext, shared: str | None) -> None:
    if shared:
        context.setCheckpointDir(shared)
    elif context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="resow-"))
