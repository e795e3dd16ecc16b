"""Session-level helpers: where jobs keep their outputs, file-system calls, join sizing.

Jobs write their tables under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a private
temporary folder; a cluster session without it is refused, because a machine-local
folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession

from ledgerloom import config


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ledgerloom-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the work root, for one job's outputs."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (one listing call, no recursion)."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file by writing a hidden sibling and renaming it into place."""
    fs, p = filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # One rename that replaces the target (atomic on HDFS and local file systems). If it fails, the old text stays.
    hadoop_fs = jvm.org.apache.hadoop.fs
    ctx = hadoop_fs.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    ctx.rename(tmp, p, options)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def run_concurrently(*tasks):
    """Run independent Spark actions as concurrent jobs (one thread each) and return their
    results in order; the first failure is raised after all have finished."""
    from pyspark import InheritableThread

    results, errors = [None] * len(tasks), []

    def runner(i, task):
        try:
            results[i] = task()
        except BaseException as exc:
            errors.append(exc)

    threads = [InheritableThread(target=runner, args=(i, t)) for i, t in enumerate(tasks)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return results


def observed(observation: Observation, otherwise: Callable[[], dict]) -> dict:
    """The figures of an observation whose action has finished.

    Where no row is left, Spark may drop the observed step from the running plan and report nothing; the figures then come
    from ``otherwise``.
    """
    try:
        return observation.get
    except Py4JJavaError:
        return otherwise()


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a plan. For Parquet it starts from the compressed size, so the rows can be several times larger."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else str(size.toString()))
    except Exception:
        return None


def is_small(df: DataFrame, limit_bytes: int = config.BROADCAST_LIMIT_BYTES) -> bool:
    """Whether the estimated size is known and within ``limit_bytes``."""
    size = estimated_bytes(df)
    return size is not None and size <= limit_bytes


def broadcast_if_small(df: DataFrame, limit_bytes: int = config.BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size is known and below ``limit_bytes``.

    Above the limit the join stays a shuffle join; adaptive execution may still switch it
    to a broadcast once the real shuffle size is known.
    """
    return df.hint("broadcast") if is_small(df, limit_bytes) else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
