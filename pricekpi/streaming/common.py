"""Stream sources and snapshot sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricekpi.plans.publishing import publish_parquet, published_path
from pricekpi.plans.workspace import FileSystem


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over a landing folder (or a single landed file)."""
    fs = FileSystem(spark, path)
    if fs.exists(path) and not fs.is_dir(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def snapshot_writer(root: str):
    """A ``foreachBatch`` function publishing each batch's full result as a new version under ``root``.

    A batch replayed after a restart publishes the same rows again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_parquet(batch, root)

    return write


def latest_snapshot(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The most recent complete snapshot under ``root`` (empty when none)."""
    path = published_path(spark, root)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to consume its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
