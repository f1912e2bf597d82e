"""Where jobs write: the cluster's shared checkpoint folder, and safe publishing.

Jobs never use a machine-local temporary folder.  Intermediate and output
tables go under the folder named by ``spark.checkpoint.dir`` (the shared
location the cluster provides for lineage cuts); if a session has none, one
is set under the session's warehouse folder, which is shared storage as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state and intermediate tables.

    The configured ``spark.checkpoint.dir`` comes first: it is the same for
    every session, so a job restarted by a new driver finds its earlier
    progress.  Otherwise the folder set with ``setCheckpointDir`` is used,
    and if there is none, one is set under the session's warehouse folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(warehouse.rstrip("/") + "/_checkpoints")
        current = sc.getCheckpointDir()
    return current


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A named folder under the checkpoint root, the same on every call."""
    return "/".join([checkpoint_root(spark).rstrip("/"), *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    return job_folder(spark, *parts, uuid.uuid4().hex)


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """The rows written to a new folder and read from there, for tables that several steps read."""
    path = fresh_folder(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class FileSystem:
    """Thin access to the Hadoop file system behind a path.

    Uses the same file system client Spark uses for the path, so publishing
    works on HDFS, object stores and local disks alike.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._path_cls(path)

    def qualify(self, path: str) -> str:
        return str(self._fs.makeQualified(self._p(path)).toString())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_dir(self, path: str) -> bool:
        return bool(self._fs.getFileStatus(self._p(path)).isDirectory())

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [str(s.getPath().getName()) for s in self._fs.listStatus(self._p(path))]


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path equals or lies inside the other; each may be on a file system of its own."""
    qa, qb = (FileSystem(spark, p).qualify(p).rstrip("/") + "/" for p in (a, b))
    return qa.startswith(qb) or qb.startswith(qa)


def refuse_overlap(spark: SparkSession, output: str, inputs: list[str]) -> None:
    """Fail before any write when ``output`` overlaps one of ``inputs``.

    Overwriting a Parquet folder that the same plan reads destroys the input
    before it is read, so such a request is refused outright.
    """
    for path in inputs:
        if overlaps(spark, output, path):
            raise ValueError(f"output path {output!r} overlaps input {path!r}; choose a new path")
