"""Declared schemas and readers for the landed input tables.

Each input is read with an explicit schema so a drifted file fails at the
scan instead of flowing wrong types downstream, and so Spark can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SERIES_CATALOG = _schema(
    ("series_id", LongType()),
    ("workbook_path", StringType()),
    ("commodity", StringType()),
    ("market", StringType()),
    ("currency", StringType()),
    ("index_code", StringType()),
    ("label_name", StringType()),
    ("label_type", StringType()),
    ("label_unit", StringType()),
    ("listed_at", TimestampNTZType()),
)

SHEET_ROWS = _schema(
    ("commodity", StringType()),
    ("path", StringType()),
    ("row_no", IntegerType()),
    ("cells", ArrayType(StringType(), True)),
)

# Earlier landings of workbooks, each with the time when it landed.
SHEET_ARCHIVE = _schema(*[(f.name, f.dataType) for f in SHEET_ROWS], ("landed_at", TimestampNTZType()))

INDEX_SOURCES = _schema(
    ("index_code", StringType()),
    ("url", StringType()),
    ("title", StringType()),
    ("unit", StringType()),
)

INDEX_RESPONSES = _schema(
    ("response_id", LongType()),
    ("index_code", StringType()),
    ("url", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

KPI_HISTORY = _schema(
    ("line_id", LongType()),
    ("series_id", LongType()),
    ("dt_cmdty", StringType()),
    ("nome_cmdty", StringType()),
    ("tipo_cmdty", StringType()),
    ("cmdty_um", StringType()),
    ("cmdty_vl_rs_um", DoubleType()),
    ("cmdty_var_mes_perc", DoubleType()),
    ("dt_etl", StringType()),
    ("obs", StringType()),
)

KPI_TABLE = _schema(
    ("series_id", LongType()),
    ("dt_cmdty", DateType()),
    ("nome_cmdty", StringType()),
    ("tipo_cmdty", StringType()),
    ("cmdty_um", StringType()),
    ("cmdty_vl_rs_um", DoubleType()),
    ("cmdty_var_mes_perc", DoubleType()),
    ("dt_etl", StringType()),
    ("obs", StringType()),
)

# Shape of the published KPI table (and of the history it is merged into).
KPI_TABLE_COLUMNS = KPI_TABLE.names

FETCH_RESULT = _schema(
    ("index_code", StringType()),
    ("url", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

SCHEMAS = {
    "series_catalog": SERIES_CATALOG,
    "sheet_rows": SHEET_ROWS,
    "sheet_archive": SHEET_ARCHIVE,
    "index_sources": INDEX_SOURCES,
    "index_responses": INDEX_RESPONSES,
    "index_archive": INDEX_RESPONSES,
    "kpi_history": KPI_HISTORY,
}

def table_path(root: str, name: str) -> str:
    """Location of a landed table: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class InputTables:
    """The four landed inputs of one refresh (plus the feed source list).

    ``root`` is a folder holding ``<table>.parquet`` for each input.  Every
    accessor returns a fresh lazy scan, so callers can prune and filter it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def paths(self) -> list[str]:
        return [table_path(self.root, name) for name in SCHEMAS]

    def series_catalog(self) -> DataFrame:
        return read_table(self.spark, self.root, "series_catalog")

    def sheet_rows(self) -> DataFrame:
        return read_table(self.spark, self.root, "sheet_rows")

    def sheet_archive(self) -> DataFrame:
        return read_table(self.spark, self.root, "sheet_archive")

    def index_sources(self) -> DataFrame:
        return read_table(self.spark, self.root, "index_sources")

    def index_responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "index_responses")

    def index_archive(self) -> DataFrame:
        return read_table(self.spark, self.root, "index_archive")

    def kpi_history(self) -> DataFrame:
        return read_table(self.spark, self.root, "kpi_history")


class FrameTables:
    """Input tables given as DataFrames, with the accessors of InputTables."""

    def __init__(self, catalog, sheet_rows, index_sources, index_responses, kpi_history):
        self._frames = {
            "series_catalog": catalog,
            "sheet_rows": sheet_rows,
            "index_sources": index_sources,
            "index_responses": index_responses,
            "kpi_history": kpi_history,
        }

    def paths(self) -> list[str]:
        return []

    def series_catalog(self) -> DataFrame:
        return self._frames["series_catalog"]

    def sheet_rows(self) -> DataFrame:
        return self._frames["sheet_rows"]

    def index_sources(self) -> DataFrame:
        return self._frames["index_sources"]

    def index_responses(self) -> DataFrame:
        return self._frames["index_responses"]

    def kpi_history(self) -> DataFrame:
        return self._frames["kpi_history"]
