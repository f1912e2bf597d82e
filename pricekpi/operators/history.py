"""The previously published KPI history: typed load, dedup and label checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricekpi.functions import parse_iso_date_strict

HISTORY_COLUMNS = [
    "line_id",
    "series_id",
    "dt_cmdty",
    "nome_cmdty",
    "tipo_cmdty",
    "cmdty_um",
    "cmdty_vl_rs_um",
    "cmdty_var_mes_perc",
    "dt_etl",
    "obs",
]

# History label columns and the catalog default each one falls back to.
LABEL_DEFAULTS = {"nome_cmdty": "label_name", "tipo_cmdty": "label_type", "cmdty_um": "label_unit"}


def history_load(history: DataFrame) -> DataFrame:
    """History with ``dt_cmdty`` as a date, failing on text that is not ISO.

    The failure names the offending ``line_id``.  Everything else is kept
    exactly as stored, repeats included.
    """
    text = F.col("dt_cmdty")
    parsed = parse_iso_date_strict(text)
    message = F.concat(
        F.lit("kpi_history line_id "),
        F.col("line_id").cast("string"),
        F.lit(" has dt_cmdty '"),
        text,
        F.lit("', which is not a yyyy-MM-dd date"),
    )
    checked = F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)
    return history.select(*[checked.alias(c) if c == "dt_cmdty" else F.col(c) for c in HISTORY_COLUMNS])


def history_dedup(loaded: DataFrame) -> DataFrame:
    """One row per (series_id, dt_cmdty), the largest ``line_id`` winning.

    All NULL dates of a series form one key.
    """
    w = Window.partitionBy("series_id", "dt_cmdty").orderBy(F.col("line_id").desc())
    return loaded.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def history_duplicate_keys(loaded: DataFrame) -> DataFrame:
    """Keys written more than once, and whether all their lines agree."""
    payload = F.struct(*[F.col(c) for c in HISTORY_COLUMNS if c not in ("line_id", "series_id", "dt_cmdty")])
    return (
        loaded.groupBy("series_id", "dt_cmdty")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            (F.countDistinct(payload) == 1).alias("identical"),
            F.max("line_id").alias("kept_line_id"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("lines") > 1)
    )


def history_orphans(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """History lines, as stored, whose series is no longer in the catalog."""
    return history.join(catalog.select("series_id"), "series_id", "left_anti").select(*HISTORY_COLUMNS)


def catalog_labels(catalog: DataFrame) -> DataFrame:
    """``(series_id, label_name, label_type, label_unit)`` of each series."""
    return catalog.select("series_id", *LABEL_DEFAULTS.values())


def fill_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Fill NULL labels from the series' catalog defaults; others stay as they are."""
    joined = df.join(labels, "series_id", "left")
    filled = {col: F.coalesce(F.col(col), F.col(default)) for col, default in LABEL_DEFAULTS.items()}
    return joined.withColumns(filled).drop(*LABEL_DEFAULTS.values())


def history_label_fill(loaded: DataFrame, catalog: DataFrame) -> DataFrame:
    """History rows with missing labels taken from the catalog defaults."""
    return fill_labels(loaded, catalog_labels(catalog)).select(*HISTORY_COLUMNS)


def history_label_conflicts(loaded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct history label texts that differ from the series' catalog default.

    Comparison is exact; a NULL default differs from any text.  Series that
    are not in the catalog are left out.
    """
    stacked = loaded.select(
        "series_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(col).alias("label"), F.col(col).alias("history_value"))
                    for col in LABEL_DEFAULTS
                ]
            )
        ),
    ).filter(F.col("history_value").isNotNull())
    defaults = catalog.select(
        "series_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(col).alias("label"), F.col(default).alias("catalog_value"))
                    for col, default in LABEL_DEFAULTS.items()
                ]
            )
        ),
    )
    return (
        stacked.join(defaults, ["series_id", "label"], "inner")
        .filter(~F.col("history_value").eqNullSafe(F.col("catalog_value")))
        .groupBy("series_id", "label", "history_value", "catalog_value")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
