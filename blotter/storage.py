"""Scratch space on storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from blotter.session import session_settings

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="blotter-")
    if not (sc.getCheckpointDir() or "").startswith(absolute_path(spark, shared_dir)):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove checkpoints, scratch directories and namespaces created in a ``with`` block on exit.

    Query results may depend on them, so they must be consumed inside the block.
    """
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Run ``callback`` when the enclosing :func:`scratch_scope` exits, if there is one."""
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(callback)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if _SCRATCH_SCOPE.get():
        checkpoint_path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        fs, hadoop_path = _get_fs_and_path(rows.sparkSession, checkpoint_path)
        register_cleanup(lambda: fs.delete(hadoop_path, True))
    return checkpointed_df


def materialize_with_metrics(
    rows: DataFrame, /, **aggregations: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the named aggregates computed over all rows."""
    checkpointed_df = materialize(rows)
    (metrics,) = checkpointed_df.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    ).collect()
    return checkpointed_df, metrics.asDict()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved against its file system and working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    return path


class UniqueDirectory:
    """A uniquely named directory, deleted on exit when used as a context manager.

    The library only ever deletes these directories and its own checkpoints.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        base_dir = parent.rstrip("/") if parent else get_shared_dir(spark)
        self.path = ensure_dir(spark, f"{base_dir}/{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        if not parent:
            register_cleanup(self.remove)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` here as Parquet and read them back, as a compressed columnar checkpoint."""
        spark = rows.sparkSession
        path = f"{self.path}/{uuid.uuid4().hex}"
        with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)
