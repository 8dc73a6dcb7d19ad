"""Schemas and readers for the sales warehouse, a folder with one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_HOUSE_SCHEMA = """
    id bigint, dwellingcode int, zoning string, street string, lotfrontage double, grlivarea bigint,
    totalbsmtsf double, lotarea bigint, garagearea double, neighborhood string, housestyle string, bldgtype string,
    roofstyle string, centerdist double, quality int, yearbuilt int, bedrooms int, centralair boolean,
    poolgrade string, saletype string, saledate date, remarks string, saleprice bigint
"""

SCHEMAS = {
    "houses": _HOUSE_SCHEMA,
    "amendments": f"change_id bigint, changed_at timestamp_ntz, is_delete boolean, {_HOUSE_SCHEMA}",
    "csv_sources": "source_id bigint, file_path string, header_line string",
    "csv_lines": "line_id bigint, source_id bigint, raw_line string",
    "listings": """
        event_id bigint, listing_id bigint, event_time timestamp_ntz, grlivarea bigint, totalbsmtsf double,
        lotarea bigint, garagearea double, neighborhood string, housestyle string, bldgtype string, roofstyle string
    """,
    "closings": "listing_id bigint, closed_at timestamp_ntz, saleprice bigint",
    "valuers": "valuer_id bigint, valuer_name string",
    "estimates": "estimate_id bigint, listing_id bigint, valuer_id bigint, estimated_at timestamp_ntz, amount double",
}

DEFAULT_BATCH_BYTES = 4 * 1024**3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's existing and new files in micro-batches of up to roughly ``batch_bytes``."""
    # The file stream source treats a plain path as a folder. A glob pattern also matches a single file.
    pattern = f"{data_dir}/{{{table_name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
