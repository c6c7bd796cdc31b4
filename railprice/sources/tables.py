"""Reading the capture tables.

Every table is one Parquet dataset named after the table inside a data folder. Only
the columns a job needs are selected, so the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CAPTURE_TABLES = (
    "search_log", "page_snapshots", "rendered_cards", "carrier_logos", "fare_log_lines",
    "route_plan", "station_suggestions", "station_requests",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one capture table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
