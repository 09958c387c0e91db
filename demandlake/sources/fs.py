"""Small filesystem helpers over the Hadoop FileSystem API, so paths may be any Hadoop URI."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, sorted; none if it is absent. For folders of months, not of data files."""
    hpath, fs = _path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one that exists)."""
    hpath, fs = _path(spark, path)
    fs.create(hpath, True).close()


@contextmanager
def marked(spark: SparkSession, paths: list[str]) -> Iterator[None]:
    """Keep a marker file at each of ``paths`` while the body runs. They stay if it fails or is stopped, so a later
    run can tell; only success removes them."""
    for path in paths:
        touch(spark, path)
    yield
    for path in paths:
        hpath, fs = _path(spark, path)
        fs.delete(hpath, False)


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder is complete once the job that wrote it committed the ``_SUCCESS`` marker."""
    return exists(spark, join(path, SUCCESS_MARKER))


def table_state(df: DataFrame, *paths: str) -> tuple:
    """A key that changes with the number or total size of the files that ``df`` reads, or the modification
    times of ``paths``, the tables' own paths.

    Spark has listed the files already, so this takes a few calls, however many files there are.
    """
    spark = df.sparkSession
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    times = []
    for path in paths:
        hpath, fs = _path(spark, path)
        times.append(int(fs.getFileStatus(hpath).getModificationTime()))
    return (len(df._jdf.inputFiles()), size, *paths, *times)


class BoundedMemo(dict):
    """A dict that forgets its oldest entries beyond ``limit``, for caches kept for a whole process."""

    def __init__(self, limit: int = 1024):
        super().__init__()
        self.limit = limit

    def __setitem__(self, key, value) -> None:
        super().__setitem__(key, value)
        while len(self) > self.limit:
            del self[next(iter(self))]


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``, also registered as the
    checkpoint folder of the session's context.

    In local mode with no setting, a fresh folder under the system temporary directory is registered as
    the checkpoint folder; on a cluster the setting is required, because a machine-local folder would not
    be visible to executors.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if configured and not current:
        context.setCheckpointDir(configured)
    if configured or current:
        return configured or current
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    import tempfile

    local = tempfile.mkdtemp(prefix="demandlake-")
    context.setCheckpointDir(local)
    return local


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared root for one run's tables."""
    return join(shared_root(spark), "demandlake", f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return a frame that reads it back, so a
    lost executor recomputes from the checkpoint rather than from the start of the lineage, and later
    uses of the frame do not repeat its work."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
