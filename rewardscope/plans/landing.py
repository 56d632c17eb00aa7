"""Landing tables as JSON text and loading them back under a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardscope.sources.files import read_json_array, read_ndjson, write_ndjson_by
from rewardscope.sources.schemas import SOL_PRICES, VALIDATOR_SNAPSHOTS
from rewardscope.sources.sinks import new_version, overwrite, warehouse_for
from rewardscope.sources.tables import read_table


def land_json_array(rows: DataFrame, path: str) -> None:
    """Write all of a small table as one document that holds one JSON array.

    For lists that stay small by nature, such as one price per day: the
    document is built in one task."""
    document = rows.agg(F.to_json(F.collect_list(F.struct(*rows.columns)), {"ignoreNullFields": "false"}).alias("value"))
    document.coalesce(1).write.text(path)


def json_array_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the daily price list as one JSON array and load the raw price
    table from it; a malformed document fails the load."""
    out = warehouse_for(spark, data_dir)
    landed = new_version(spark, f"{out}/landed/price_list")
    land_json_array(read_table(spark, data_dir, "sol_prices"), landed)
    return overwrite(read_json_array(spark, landed, SOL_PRICES), f"{out}/raw_price_list")


def ndjson_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the snapshots as lines of JSON, one set of files per snapshot date,
    and load them into a table; a malformed line fails the load.

    Every run lands in a folder of its own and loads only that, so a date that
    has left the input leaves the table too."""
    out = warehouse_for(spark, data_dir)
    landed = new_version(spark, f"{out}/landed/snapshots")
    write_ndjson_by(read_table(spark, data_dir, "validator_snapshots"), landed, "snapshot_date")
    return overwrite(read_ndjson(spark, landed, VALIDATOR_SNAPSHOTS), f"{out}/loaded_snapshots")


# Reference SQL (DuckDB) over tables registered under their own names.
JSON_ARRAY_LOAD_SQL = "SELECT date, sol_price_usd FROM sol_prices"
NDJSON_ROUNDTRIP_SQL = "SELECT * FROM validator_snapshots"
