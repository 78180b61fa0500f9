"""Small hand-made sales and customer tables with hand-derived results.

All rows are invented for the tests.  Target brand ``B1``.  Customer 1 is
listed twice, customer 3 has no sales and customer 9 is unknown; line 7
repeats line 1 and lands later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.tables import CUSTOMER_MASTER_SCHEMA, INVOICE_LINES_SCHEMA

TARGET = "B1"

CUSTOMERS = [
    (1, "Shop One", "North", "Shop", "Town", dt.date(2020, 1, 1)),
    (1, "Shop One", "North", "Shop", "Town", dt.date(2020, 1, 1)),
    (2, "Bar Two", "South", "Bar", "Town", dt.date(2020, 1, 1)),
    (3, "Bar Three", "North", "Bar", "Town", dt.date(2020, 1, 1)),
]

# line, customer, ym, brand, segment, volume, net_revenue, discount
LINES = [
    (1, 1, 202301, "B1", "Core", 2.0, 80.0, -20.0),
    (2, 1, 202301, "B2", "Premium", 1.5, 100.0, 0.0),
    (3, 1, 202302, "B2", "Premium", 1.0, 60.0, -40.0),
    (4, 1, 202303, "B1", "Core", 3.0, 90.0, -10.0),
    (5, 1, 202303, "B1", "Core", 5.0, 70.0, -30.0),
    (6, 1, 202303, "B2", "Premium", 10.0, 0.0, -5.0),
    (7, 1, 202301, "B1", "Core", 2.0, 80.0, -20.0),
    (8, 2, 202301, "B2", "Premium", 2.5, 0.0, 0.0),
    (9, 2, 202302, "B1", "Core", 9.5, 2600000.0, 0.0),
    (10, 9, 202301, "B1", "Core", 4.0, -50.0, -10.0),
]

SCORES = [(1, 0.95), (1, 0.85), (0, 0.75), (1, 0.7), (0, 0.45), (1, 0.45), (0, 0.25), (0, 0.05)]


def invoice_lines(spark: SparkSession) -> DataFrame:
    base = dt.datetime(2023, 4, 1, 8, 0, 0)
    rows = [
        (line, "golden.xlsx", line + 1, base + dt.timedelta(minutes=line), cust, ym, brand, seg, vol, rev, disc)
        for line, cust, ym, brand, seg, vol, rev, disc in LINES
    ]
    return spark.createDataFrame(rows, INVOICE_LINES_SCHEMA)


def customer_master(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CUSTOMERS, CUSTOMER_MASTER_SCHEMA)


def scores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SCORES, "label int, score double")
