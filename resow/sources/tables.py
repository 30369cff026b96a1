"""Readers for the input tables, each a ``<name>.parquet`` file or directory under one root."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from resow.functions.dates import parse_date
from resow.sources.bucketed import (
    BUCKET_KEYS,
    SEGMENT_COLUMN,
    CustomerSegment,
    read_customer_segments,
    write_bucketed,
)
from resow.sources.schemas import TABLE_SCHEMAS
from resow.storage.files import Folder

# By default Spark skips files a week older than the newest, such as restored or copied backfills.
MAX_FILE_AGE = "36500d"


class Tables:
    """Reads the tables in a directory, parsing the dates in ``orders`` and ``contacts``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def read(self, name: str) -> DataFrame:
        """Read a table as stored, without parsing dates."""
        path = (self.folder / f"{name}.parquet").path
        return (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            .parquet(path)
            .drop(SEGMENT_COLUMN)
        )

    def read_growing(self, name: str) -> DataFrame:
        """Read a table that is appended to over time."""
        return self.read(name)

    @property
    def orders(self) -> DataFrame:
        return _with_parsed_date(self.read_growing("order_lines"), "order_date")

    @property
    def contacts(self) -> DataFrame:
        return _with_parsed_date(self.read_growing("crm_contacts"), "activity_date")

    @property
    def upload_lines(self) -> DataFrame:
        return self.read_growing("upload_lines")

    @property
    def market(self) -> DataFrame:
        return self.read("market_size")

    @property
    def spellings(self) -> DataFrame:
        return self.read("state_spellings")

    @property
    def uploads(self) -> DataFrame:
        return self.read("uploads")

    @property
    def shares(self) -> list[CustomerSegment] | None:
        """``orders`` and ``contacts`` by customer segment, or None if they are not bucketed."""
        segments = read_customer_segments(self.folder)
        return segments and [
            CustomerSegment(
                _with_parsed_date(orders, "order_date"),
                _with_parsed_date(contacts, "activity_date"),
            )
            for orders, contacts in segments
        ]

    def save_bucketed(self, data_dir: str, num_buckets: int) -> "Tables":
        """Copy the job input tables to a new directory, bucketing orders and contacts by customer.

        Any query can read the copy, and those that build customer features skip their largest
        shuffle. Each bucket is read by one task, so use about one per 256 MB of order lines.
        """
        target = Tables(self.spark, data_dir)
        for name in ("market_size", "state_spellings"):
            if self.folder.has(f"{name}.parquet"):
                self.read(name).write.parquet((target.folder / f"{name}.parquet").path)
        write_bucketed(
            {name: self.read(name) for name in BUCKET_KEYS}, target.folder, num_buckets
        )
        return target

    def stamps(self, *names: str) -> list[tuple]:
        """Return fingerprints that change when a named table is moved, rewritten or appended to."""
        return [
            (self.folder.path, name, *self.folder.stamp(f"{name}.parquet"))
            for name in names
        ]


class StreamingTables(Tables):
    """A ``Tables`` variant that reads the tables receiving appends as file streams.

    ``batch_bytes`` limits the input size of a micro-batch, and therefore the work lost on failure.
    """

    def __init__(self, spark: SparkSession, data_dir: str, batch_bytes: int = 1 << 40):
        super().__init__(spark, data_dir)
        self.batch_bytes = batch_bytes

    def read_growing(self, name: str) -> DataFrame:
        """Read the table as a file stream, regardless of how old the files are on arrival."""
        source = self.folder / f"{name}.parquet"
        if not source.is_folder():
            # The stream reader needs a directory or a glob, so wrap a single file name in braces.
            source = self.folder / f"{{{name}.parquet}}"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        reader.options(maxBytesPerTrigger=self.batch_bytes, maxFileAge=MAX_FILE_AGE)
        return reader.parquet(source.path).drop(SEGMENT_COLUMN)


def read_sheet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a manually maintained spreadsheet saved as semicolon-delimited CSV without a header."""
    return spark.read.csv(
        path, TABLE_SCHEMAS[name], sep=";", escape='"', mode="FAILFAST"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _with_parsed_date(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, parse_date(F.col(column)))
