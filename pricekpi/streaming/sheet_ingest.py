"""Clean workbook rows continuously as decoded workbooks land.

Rows of one workbook may arrive in any order over several batches.  A
stateful step keyed by workbook ``path`` keeps the header once it has
arrived and holds data rows that came before it; it releases each data row,
with its first two cells and the header layout, as soon as the header is
known.  Parsing then uses the same column expressions as the batch cleaning,
so the stream's output equals :func:`pricekpi.operators.sheets.sheet_clean`
over everything that has landed.  State per workbook is its header plus the
rows still waiting for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricekpi.operators.sheets import HEADER_ROW, header_layout, parse_data_cells
from pricekpi.sources.tables import SHEET_ROWS
from pricekpi.streaming.common import read_stream, run_available

RELEASED = "path string, commodity string, row_no int, _c1 string, _c2 string, header array<string>"
STATE = "header array<string>, pending array<struct<commodity:string,row_no:int,c1:string,c2:string>>"
CLEAN_COLUMNS = ["path", "row_no", "month", "price_text", "price", "ok"]


def release_function(header_row: int = HEADER_ROW):
    """The per-workbook state function, as a closure shipped by value.

    It keeps a workbook's header and emits its data rows once the header is
    known; rows that arrive earlier wait in the state.
    """

    def release(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        header, pending = (None, [])
        if state.exists:
            header, pending = state.get
            pending = list(pending or [])
        arrived = []
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if row.row_no == header_row:
                    header = list(row.hdr) if row.hdr is not None else []
                else:
                    arrived.append((row.commodity, int(row.row_no), row.c1, row.c2))
        waiting = [tuple(p) for p in pending] + arrived
        if header is None:
            state.update((None, waiting))
            return
        state.update((header, []))
        if waiting:
            yield pd.DataFrame(
                {
                    "path": [key[0]] * len(waiting),
                    "commodity": [w[0] for w in waiting],
                    "row_no": [w[1] for w in waiting],
                    "_c1": [w[2] for w in waiting],
                    "_c2": [w[3] for w in waiting],
                    "header": [header] * len(waiting),
                }
            )

    return release


def clean_stream(sheet_rows: DataFrame) -> DataFrame:
    """Streaming sheet cleaning: released rows parsed like the batch job."""
    cells = sheet_rows.filter(F.col("row_no") >= HEADER_ROW).select(
        "path",
        "commodity",
        "row_no",
        F.get(F.col("cells"), 0).alias("c1"),
        F.get(F.col("cells"), 1).alias("c2"),
        F.when(F.col("row_no") == HEADER_ROW, F.col("cells")).alias("hdr"),
    )
    released = cells.groupBy("path").applyInPandasWithState(
        release_function(), RELEASED, STATE, "append", GroupStateTimeout.NoTimeout
    )
    date_col, _, valid = header_layout(F.col("header"))
    readable = released.filter(valid).withColumn("date_first", date_col == 1)
    parsed = parse_data_cells(readable.drop("header"))
    return parsed.filter(F.col("month").isNotNull()).select(*CLEAN_COLUMNS)


def ingest_sheets(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the ingest over what has landed under ``source``; return the output table.

    Progress and per-workbook state live in ``checkpoint``; cleaned rows are
    appended to the Parquet table at ``output`` exactly once.
    """
    stream = read_stream(spark, source, SHEET_ROWS, max_files_per_trigger)
    query = (
        clean_stream(stream)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.parquet(output)
