"""Where jobs read their inputs and write their tables.

Inputs are Parquet tables in a data folder, one ``<name>.parquet`` each.
Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``; each job run takes a fresh sub-folder, so a job
only ever removes what it wrote itself in the same run.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not (spark.sparkContext.master or "").startswith("local["):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    # A local session without a checkpoint folder: use a private one.
    root = "file:" + tempfile.mkdtemp(prefix="tablewright-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint folder, as a full path that
    Spark resolves the same way on every machine."""
    fs, path = _fs_path(spark, f"{_checkpoint_root(spark)}/tablewright-runs/{job}-{uuid.uuid4().hex[:12]}")
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def reread(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return a frame over what was written.

    This cuts the lineage of a long plan and survives executor loss, unlike
    caching or local checkpoints.
    """
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def deal_out(rows: DataFrame, column: str, path: str) -> DataFrame:
    """Write ``rows`` to ``path``, one folder per value of ``column`` (text), and return a frame over them.

    Rows of a value come together first, in parts of bounded size. So a task sorts one part, not all that it has read.
    """
    rows.hint("rebalance", column).write.partitionBy(column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_own(spark: SparkSession, path: str, made_by: str) -> None:
    """Remove a folder this job run made itself. ``made_by`` is the run folder from ``run_dir``;
    anything outside it is refused."""
    norm = os.path.normpath(path)
    if not norm.startswith(os.path.normpath(made_by) + os.sep):
        raise ValueError(f"refusing to remove {path!r}: not inside this run's folder {made_by!r}")
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, on whatever file system it lies; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Let a small file appear whole or not at all. One that exists is never replaced."""
    fs, target = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{os.path.dirname(path)}/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """A small file that ``publish_text`` made."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def ship_by_value(fn) -> None:
    """Let Python workers run ``fn`` without this package installed: what it uses of the package is
    serialised with the function instead of imported by name."""
    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if fn.__module__.split(".")[0] == package.__name__:
        cloudpickle.register_pickle_by_value(package)
