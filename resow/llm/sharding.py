"""Globally shuffle a larger-than-memory corpus and split it into shards of equal row counts.

The first pass partitions the records into memory-sized buckets by a seeded hash. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets then gives a uniformly
random permutation of all records (Rao, 1961; Sandelius, 1962).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.llm.documents import Documents, text_or_empty
from resow.scaling.lookup import Lookup
from resow.scaling.ordering import with_running_totals
from resow.storage.scratch import staged, temporary_tables

BUCKET_BYTES = 16 << 20
ROW_OVERHEAD = 128
# Maximum number of copies of a duplicated row to generate per chunk.
COPIES_AT_ONCE = 4096
DIGEST_COLUMNS = ["digest", "second_digest"]


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle rows, adding ``shard`` and ``slot``, a contiguous 0-based index within the shard.

    Shard row counts differ by at most one. The order depends only on the rows, the seed and
    ``bucket_bytes``, not on the input partitioning, so task retries are deterministic.

    All rows are kept, including those with null or empty values. Exact duplicates are shuffled
    like any other rows, and each gets its own slot. With fewer rows than shards, the last shards
    are empty. Very long texts are not split and may push a bucket over ``bucket_bytes``.
    See ``documents`` for the handling of extra columns and empty tables.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    corpus = Documents.of(docs)
    records = _with_digest(corpus.rows.select(*corpus.given))
    with temporary_tables(docs.sparkSession) as stage:
        row_bytes = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD
        digest_stats = stage(
            records.groupBy(*DIGEST_COLUMNS).agg(
                F.count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
            )
        )
        n_rows, n_bytes, max_copies = digest_stats.agg(
            F.sum("copies"), F.sum("bytes"), F.max("copies")
        ).first()
        buckets = math.ceil((n_bytes or 1) / bucket_bytes)
        bucket = F.pmod(F.xxhash64(F.lit(seed), *DIGEST_COLUMNS, "copy"), buckets).cast(
            "int"
        )
        bucket_counts = (
            _explode_copies(digest_stats).groupBy(bucket.alias("bucket")).count()
        )
        bucket_ends = with_running_totals(
            bucket_counts, [], ["bucket"], {"end": F.col("count")}
        )
        bucket_offsets = staged(
            bucket_ends.selectExpr("bucket", "end - count AS start")
        )
        duplicate_counts = (
            staged(digest_stats.filter("copies > 1").drop("bytes"))
            if max_copies != 1
            else None
        )

    def shuffle_bucket(rows: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        # Row arrival order is nondeterministic, so sort before shuffling.
        order = np.lexsort(
            [rows[name].to_numpy() for name in (*DIGEST_COLUMNS, "copy")]
        ).tolist()
        fisher_yates(
            order,
            np.random.default_rng(
                [seed % (1 << 64), bucket_offset["bucket"][0].as_py()]
            ),
        )
        positions = bucket_offset["start"][0].as_py() + np.arange(len(order))
        return rows.take(order).append_column("position", pa.array(positions))

    bucketed = _with_copy_numbers(records, duplicate_counts).withColumn(
        "bucket", bucket
    )
    schema = bucketed.withColumn("position", F.lit(0).cast("long")).schema.toNullable()
    shuffled = (
        _group_by_bucket(bucketed, buckets)
        .cogroup(_group_by_bucket(bucket_offsets, buckets))
        .applyInArrow(shuffle_bucket, schema)
    )
    return corpus.result(shuffled, **_shard_and_slot(n_rows or 0, shards))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet dataset partitioned by shard, and read it back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_rows = sharded.sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(items: list, rng: np.random.Generator) -> None:
    """Shuffle ``items`` in place, with every permutation equally likely."""
    swap_indices = rng.integers(np.arange(len(items)), len(items)).tolist()
    for i, j in enumerate(swap_indices):
        items[i], items[j] = items[j], items[i]


def _with_digest(rows: DataFrame) -> DataFrame:
    """Add a 128-bit row digest computed over all columns."""
    hash_inputs = []
    for name, dtype in rows.dtypes:
        # Spark's hash functions skip nulls, reject maps and flatten arrays.
        is_nested = dtype.startswith(("array", "map", "struct", "variant"))
        hash_inputs += [F.isnull(name), F.to_json(name) if is_nested else F.col(name)]
    return rows.withColumns(
        {name: F.xxhash64(F.lit(name), *hash_inputs) for name in DIGEST_COLUMNS}
    )


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a ``copy`` index, spreading large counts over tasks."""
    first_copy = F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_AT_ONCE))
    )
    last_copy = F.least(F.col("first") + COPIES_AT_ONCE, "copies") - 1
    duplicate_rows = (
        rows.filter("copies > 1")
        .withColumn("first", first_copy)
        .repartition(*DIGEST_COLUMNS, "first")
        .withColumn("copy", F.explode(F.sequence("first", last_copy)))
        .drop("first")
    )
    unique_rows = rows.filter("copies = 1").withColumn("copy", F.lit(0).cast("long"))
    return unique_rows.unionByName(duplicate_rows).drop("copies")


def _with_copy_numbers(
    records: DataFrame, duplicate_counts: DataFrame | None
) -> DataFrame:
    """Salt duplicate rows with a ``copy`` index so they do not all hash to the same bucket."""
    if duplicate_counts is None:
        return records.withColumn("copy", F.lit(0).cast("long"))
    with_counts = Lookup.of_stored(duplicate_counts).join_to(records, DIGEST_COLUMNS)
    unique_rows = _with_copy_numbers(
        with_counts.filter("copies IS NULL").drop("copies"), None
    )
    return unique_rows.unionByName(
        _explode_copies(with_counts.filter("copies > 1").dropDuplicates(DIGEST_COLUMNS))
    )


def _group_by_bucket(rows: DataFrame, buckets: int):
    return rows.repartitionById(buckets, "bucket").groupBy("bucket")


def _shard_and_slot(n_rows: int, shards: int) -> dict[str, Column]:
    """Map positions to contiguous shards, giving one remainder row to each of the first shards."""
    base_size, remainder = divmod(n_rows, shards)
    shard = F.expr(
        f"if(position < {remainder * (base_size + 1)}L, position div {base_size + 1}L,"
        f" (position - {remainder}) div {max(base_size, 1)}L)"
    )
    slot = F.col("position") - shard * base_size - F.least(shard, F.lit(remainder))
    return {"shard": shard.cast("int"), "slot": slot}
