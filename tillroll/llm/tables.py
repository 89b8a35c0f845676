"""Reading the text tables, and writing intermediate results that survive lost executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Deletes the shuffle files of a write as soon as it is done; they could last until the session ends.
_FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<base_dir>/<name>.parquet`` on any file system Spark reads."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the cluster's shared checkpoint folder.

    A local session that has none gets a temporary folder; a cluster must set
    ``spark.checkpoint.dir``.
    """
    context = spark.sparkContext
    base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tillroll-")
        context.setCheckpointDir(base)
    return f"{base}/{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(_FREES_SHUFFLES, None)
    conf.set(_FREES_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(_FREES_SHUFFLES) if before is None else conf.set(_FREES_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps read the written rows, so a lost executor costs a re-read and not the
    work before it, and values made while writing (row numbers) stay the same.
    """
    return _write(df, shared_folder(df.sparkSession))


class Scratch:
    """Stored results that are needed for a while only. What is left of them is deleted at the end of a ``with`` block."""

    def __init__(self) -> None:
        self._made: list[tuple[DataFrame, str]] = []

    def stored(self, df: DataFrame) -> DataFrame:
        """As the function ``stored``; nothing may read the result after it was dropped."""
        path = shared_folder(df.sparkSession)
        self._made.append((df, path))
        written = _write(df, path)
        self._made[-1] = (written, path)
        return written

    def drop(self, *results: DataFrame) -> None:
        """Delete these results of ``stored``; others are ignored."""
        gone = [made for made in self._made if any(made[0] is r for r in results)]
        self._made = [made for made in self._made if made not in gone]
        for df, path in gone:
            at = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(at, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self.drop(*[df for df, _ in self._made])
