"""Order lines and contacts bucketed by customer, so that they are shuffled only once, on write.

Both tables use the same bucketing, so a customer's history and contact flags can be aggregated and
joined without a shuffle. Hot keys (customers with too many rows for one task) are stored in
unbucketed files and use the usual partial aggregation before a shuffle.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resow.functions.sql import text_literal
from resow.scaling.hot_keys import HotKeys
from resow.session import map_concurrently
from resow.sources.schemas import TABLE_SCHEMAS
from resow.storage.files import Folder

# The customer ID column of each table.
BUCKET_KEYS = {"order_lines": "customer_id", "crm_contacts": "party_id"}
# Marker file containing the bucket count. Written last, once both tables are complete.
BUCKETS_FILE = "_customer_buckets"
# A plain Parquet read discovers a table's two subdirectories as an extra partition column.
SEGMENT_COLUMN = "customers"
ORDINARY = f"{SEGMENT_COLUMN}=ordinary"
HOT = f"{SEGMENT_COLUMN}=hot"


class CustomerSegment(NamedTuple):
    """All orders and contacts for a subset of customers. Needs no shuffle before aggregation."""

    orders: DataFrame
    contacts: DataFrame


def write_bucketed(
    tables: dict[str, DataFrame], folder: Folder, num_buckets: int
) -> None:
    """Write both tables, keyed by name, as bucketed tables. They must not already exist."""
    if num_buckets < 1:
        raise ValueError("there must be at least one bucket")
    keyed_dfs = {
        name: tables[name].withColumn("key", F.col(key))
        for name, key in BUCKET_KEYS.items()
    }
    order_keys, contact_keys = (df.select("key") for df in keyed_dfs.values())
    is_hot = HotKeys.find(
        order_keys.union(contact_keys), ["key"], tasks=num_buckets
    ).is_hot

    def write_table(name: str, key: str) -> None:
        table_dir = folder / f"{name}.parquet"
        keyed_dfs[name].filter(is_hot).drop("key").write.parquet((table_dir / HOT).path)
        # Repartition by the bucket key to write one file per bucket.
        ordinary_df = (
            keyed_dfs[name].filter(~is_hot).drop("key").repartition(num_buckets, key)
        )
        with _temp_catalog_table(folder.spark) as temp_table:
            writer = ordinary_df.write.bucketBy(num_buckets, key).sortBy(key)
            writer.saveAsTable(
                temp_table, "parquet", path=(table_dir / ORDINARY).qualified()
            )

    map_concurrently(folder.spark, write_table, BUCKET_KEYS, BUCKET_KEYS.values())
    folder.write_text(BUCKETS_FILE, str(num_buckets))


def read_customer_segments(folder: Folder) -> list[CustomerSegment] | None:
    """Read the ordinary and hot customer segments, or return None if the data is not bucketed."""
    if not folder.has(BUCKETS_FILE):
        return None
    spark = folder.spark
    num_buckets = int(folder.read_text(BUCKETS_FILE))

    def read_ordinary(name: str, key: str) -> DataFrame:
        location = text_literal((folder / f"{name}.parquet" / ORDINARY).qualified())
        with _temp_catalog_table(spark) as temp_table:
            spark.sql(f"""
                CREATE TABLE {temp_table} ({TABLE_SCHEMAS[name]}) USING parquet LOCATION {location}
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS""")
            return spark.table(temp_table)

    def read_hot(name: str) -> DataFrame:
        path = (folder / f"{name}.parquet" / HOT).path
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    return [
        CustomerSegment(*map(read_ordinary, BUCKET_KEYS, BUCKET_KEYS.values())),
        CustomerSegment(*map(read_hot, BUCKET_KEYS)),
    ]


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark reads bucketing metadata only from the catalog.

    The table is external, so dropping it on exit affects neither its files nor plans reading them.
    """
    name = f"resow_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
