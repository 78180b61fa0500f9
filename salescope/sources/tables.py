"""Declared schemas and loaders for the sales, customer and landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INVOICE_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source_file", StringType()),
        StructField("source_row", IntegerType()),
        StructField("loaded_at", TimestampType()),
        StructField("customer_id", LongType()),
        StructField("ym", IntegerType()),
        StructField("brand", StringType()),
        StructField("segment", StringType()),
        StructField("volume", DoubleType()),
        StructField("net_revenue", DoubleType()),
        StructField("discount", DoubleType()),
    ]
)

CUSTOMER_MASTER_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("territory", StringType()),
        StructField("channel", StringType()),
        StructField("city", StringType()),
        StructField("registered_on", DateType()),
    ]
)

LANDED_FILES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

FILE_MANIFEST_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("size", LongType()),
        StructField("md5", StringType()),
        StructField("hash", StringType()),
    ]
)

SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "customer_master": CUSTOMER_MASTER_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "file_manifest": FILE_MANIFEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its declared schema, so
    types never depend on inference and filters reach the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_master")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_manifest")
