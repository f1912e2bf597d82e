"""Keep the published KPI table current as workbooks and index fetches land.

Sheet rows and fetch results are read as streams; the catalog and the
history are read as they stand.  Every micro-batch first lands its rows
(written per batch id, so a replayed batch lands the same files again),
then finds the series it affects: series whose workbook received rows, and
every series of an index that received a fetch (a new usable fetch changes
that index's factor, so all its prices change).  Only these are recomputed,
with the batch refresh over everything landed so far, and take the place of
all their earlier rows in the published table and in the quarantine list;
buckets without such a series are not written again.  A batch that affects
most series recomputes all of them.  Keys are therefore replaced, never
appended twice, and rows that a series no longer has are gone.  Once all input is consumed both
tables equal those of a full refresh of the same inputs.

What has landed and how far the streams were read stays from day to day.
The first run of a new run date recomputes every series, which also takes in
changes of the catalog and the history.  Readers see one complete version at
any moment (:mod:`pricekpi.plans.publishing`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricekpi.operators.joins import join_listed
from pricekpi.plans.incremental import replace_series
from pricekpi.plans.publishing import BucketedTable
from pricekpi.plans.refresh import QUARANTINE, build_refresh
from pricekpi.plans.workspace import FileSystem
from pricekpi.sources.tables import INDEX_RESPONSES, KPI_TABLE, SHEET_ROWS, FrameTables, InputTables
from pricekpi.streaming.common import read_stream, run_available


class ContinuousRefresh:
    """State and folders of one continuously refreshed KPI table."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, run_date: str):
        self.spark = spark
        self.static = InputTables(spark, tables_dir)
        self.root = root.rstrip("/")
        self.run_date = run_date
        self.published = BucketedTable(spark, f"{self.root}/kpi/run_date={run_date}", KPI_TABLE)
        self.quarantine = BucketedTable(spark, f"{self.root}/quarantine/run_date={run_date}", QUARANTINE)
        self.landed_sheets = f"{self.root}/landed/sheet_rows"
        self.landed_responses = f"{self.root}/landed/index_responses"
        self.fs = FileSystem(spark, self.root)

    def _landed(self, folder: str, schema) -> DataFrame:
        if not self.fs.exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", folder).parquet(folder).select(*schema.fieldNames())

    def _recompute(self, affected: DataFrame | None) -> None:
        """Publish new versions in which the affected series (all when None) are computed anew."""
        catalog, history = self.static.series_catalog(), self.static.kpi_history()
        sheets = self._landed(self.landed_sheets, SHEET_ROWS)
        if affected is not None:
            catalog = join_listed(catalog, affected, ["series_id"])
            history = join_listed(history, affected, ["series_id"])
            sheets = join_listed(sheets, catalog.select(F.col("workbook_path").alias("path")), ["path"])
        responses = self._landed(self.landed_responses, INDEX_RESPONSES)
        tables = FrameTables(catalog, sheets, self.static.index_sources(), responses, history)
        plan = build_refresh(tables, self.run_date)
        # The KPI table comes last: where it has a version, the quarantine list has one too.
        replace_series(self.quarantine, plan.quarantine, affected)
        replace_series(self.published, plan.table, affected)

    def _affected_by_sheets(self, batch: DataFrame) -> DataFrame:
        paths = batch.select(F.col("path").alias("workbook_path")).distinct()
        return self.static.series_catalog().join(paths, "workbook_path", "left_semi").select("series_id")

    def _affected_by_responses(self, batch: DataFrame) -> DataFrame:
        codes = batch.select("index_code").distinct()
        return self.static.series_catalog().join(codes, "index_code", "left_semi").select("series_id")

    def _batch_function(self, landing: str, affected):
        def handle(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{landing}/batch={batch_id:012d}")
            series = affected(self.spark.read.parquet(f"{landing}/batch={batch_id:012d}"))
            number = series.count()
            if number:
                most = 2 * number > self.static.series_catalog().count()
                self._recompute(None if most else series)

        return handle

    def initialize(self) -> None:
        """Publish the first versions of the run date from the history and what has landed so far."""
        if not self.published.exists():
            self._recompute(None)

    def consume(self, stream: DataFrame, landing: str, affected, checkpoint: str) -> None:
        query = (
            stream.writeStream.foreachBatch(self._batch_function(landing, affected))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        run_available(query)

    def run(self, sheets_source: str, responses_source: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Consume what has landed on both streams; return the published table.

        Fetches come first: each may affect all series of its index, which takes
        longer once the new sheet rows have landed too.
        """
        self.initialize()
        responses = read_stream(self.spark, responses_source, INDEX_RESPONSES, max_files_per_trigger)
        self.consume(
            responses, self.landed_responses, self._affected_by_responses, f"{self.root}/_checkpoints/responses"
        )
        sheets = read_stream(self.spark, sheets_source, SHEET_ROWS, max_files_per_trigger)
        self.consume(sheets, self.landed_sheets, self._affected_by_sheets, f"{self.root}/_checkpoints/sheets")
        return self.published.read()
