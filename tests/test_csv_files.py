"""CSV export and re-import of the base table keep every value."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from salescope.sources import csv_files

# Made-up rows with awkward text: delimiters, quotes, line breaks, padding,
# non-ASCII letters, empty text and nulls.
ROWS = [
    ("Costa Atlántica", "Bar, Grill", -0.0, 'Alta "Pils"', dt.date(2023, 1, 1), 1, 2.5, 1, 0.0, 0.0, "2023-01"),
    ("Norte ", "Tienda\nEsquina", -1234.5, "alta pils", dt.date(2023, 2, 1), 900000000001, 0.1 + 0.2, 0, 1e-12, 123456789.125, "2023-02"),
    (None, "", None, None, dt.date(2024, 12, 1), 3, None, 0, 5.0, 7.0, "2024-12"),
    (" Sur", "Bar", 3.0, "B" * 5000, dt.date(2019, 7, 1), 4, -2.0, 1, 0.3, 0.7, "2019-07"),
    ("\u0001", "\u0000", 3.0, "null", dt.date(2019, 8, 1), 5, -2.0, 1, 0.3, 0.7, "2019-08"),
]


def test_round_trip_keeps_values(spark):
    df = spark.createDataFrame(ROWS, csv_files.BASE_TABLE_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="salescope-csv-", dir="/tmp"), "abt")
    csv_files.write_csv(df.repartition(3), path)
    back = csv_files.read_base_table_csv(spark, path)
    assert back.schema == df.schema
    got = sorted(back.collect(), key=lambda r: r["customer_id"])
    want = sorted(df.collect(), key=lambda r: r["customer_id"])
    assert got == want
    header_rows = back.where("territory = 'territory'").count()
    assert header_rows == 0
