"""Reading the bronze tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def raw_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lead records: thirteen text fields, source_file and received_at."""
    return read_table(spark, tables_dir, "raw_funnel")


def raw_metas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form monthly goals: data, conta, perfil, etapa, meta, all text."""
    return read_table(spark, tables_dir, "raw_metas")


def funnel_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing CSV files as (file_name, line_no, line) text lines."""
    return read_table(spark, tables_dir, "funnel_csv_lines")
