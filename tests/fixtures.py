"""Small hand-built input tables, written as Parquet under a scratch folder.

All names, prices and rates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pricekpi.sources.tables import SCHEMAS

HEADER = ["Data", "À vista R$", "À vista US$"]

# The worked example: one workbook, one index feed, four history lines.
GOLDEN_SHEET = [
    (1, ["Monthly prices"]),
    (2, []),
    (3, ["Source: invented"]),
    (4, HEADER),
    (5, ["09/2022", "300.00", "57.10"]),
    (6, ["10/2022", "290.125", "55.20"]),
    (7, ["12/2022", None, None]),
    (8, ["01/2023", "320.00", "61.50"]),
    (9, ["Total", "999", None]),
]

GOLDEN_FEED = [
    ("01/09/2022", "-0.25"),
    ("01/10/2022", "0.50"),
    ("01/11/2022", "0.25"),
    ("01/12/2022", "1.50"),
    ("01/01/2023", "0.75"),
    ("01/02/2023", "1.00"),
    ("01/03/2023", "0.50"),
]

GOLDEN_HISTORY = [
    ("2022-09-01", "Old", "Legacy", "head", 280.00, 0.014, "2022-12-05"),
    ("2022-09-01", "Old", "Legacy", "head", 281.00, 0.125, "2022-12-05"),
    ("2022-10-01", None, "Legacy", "head", 295.555, None, "2022-12-05"),
    ("2022-11-01", "Old", "Legacy", "head", 1.00, 0.99, "2022-12-05"),
]


def feed_body(records) -> str:
    return json.dumps([{"data": d, "valor": v} for d, v in records])


def write_tables(spark, root: str, sheets=None, catalog=None, responses=None, history=None, sources=None) -> str:
    """Write the five input tables under ``root`` and return ``root``."""
    sheets = sheets if sheets is not None else {"wb/cattle.xlsx": GOLDEN_SHEET}
    sheet_rows = [
        ("fed_cattle", path, row_no, cells) for path, rows in sheets.items() for row_no, cells in rows
    ]
    catalog = catalog if catalog is not None else [
        (1, "wb/cattle.xlsx", "fed_cattle", "north", "BRL", "cpi", "Cattle", "Spot", "15 kg",
         dt.datetime(2020, 1, 1)),
    ]
    responses = responses if responses is not None else [
        (10, "cpi", "https://feeds.invalid/cpi", dt.datetime(2024, 11, 5, 10), 200, feed_body(GOLDEN_FEED), None),
    ]
    history = history if history is not None else [
        (i + 1, 1, *row[:6], row[6], None) for i, row in enumerate(GOLDEN_HISTORY)
    ]
    sources = sources if sources is not None else [
        ("cpi", "https://feeds.invalid/cpi", "Consumer prices", "percent per month"),
    ]
    data = {
        "sheet_rows": sheet_rows,
        "series_catalog": catalog,
        "index_responses": responses,
        "kpi_history": history,
        "index_sources": sources,
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
