"""Monthly commodity price KPIs on Spark.

The library turns decoded spreadsheets of monthly spot prices, landed
inflation-index feeds and a previously published KPI history into an
inflation-adjusted, month-on-month KPI table, for any number of price
series at once. Every step is a DataFrame transformation; see README.md.
"""

ANCHOR_MONTH = "2022-12-01"
