"""Data skew detection: find hot keys that have too many rows for one task.

Rows are counted per hash bucket rather than per key. This bounds the number of rows each task
shuffles and never misses a hot key. The few non-hot keys that share a bucket with a hot key are
also treated as hot, which does not affect results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Use many more buckets than shuffle partitions, so a typical bucket is far below the hot threshold.
BUCKETS_PER_PARTITION = 8
MIN_BUCKETS = 1024
# Minimum hot threshold: this many rows never cause a straggler, even if they dominate a small table.
HARMLESS_ROWS = 1000
# A row may take tens of bytes in a shuffle, but a kilobyte during a sort or aggregation.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets of a key that would each fill over half of an average shuffle partition.

    Regardless of partition size, a bucket is also hot if it exceeds an even share of the rows by
    ``ROWS_PER_TASK``.
    """

    bucket: Column
    # Maps each hot bucket to the number of tasks its rows must be spread across.
    tasks_needed: dict[int, int]
    # Total row count of the non-hot buckets.
    ordinary_rows: int
    all_rows: int

    @classmethod
    def find(
        cls, rows: DataFrame, key: Sequence[str], tasks: int | None = None
    ) -> "HotKeys":
        """Eagerly detect hot keys in ``rows``, reading only the key and filter columns.

        ``tasks`` is the target partition count and defaults to the session's shuffle partitions.
        """
        bucket = cls.bucket_of(rows.sparkSession, key, tasks)
        return cls.from_counts(bucket, rows.groupBy(bucket).count(), tasks)

    @staticmethod
    def bucket_of(
        spark: SparkSession, key: Sequence[str], tasks: int | None = None
    ) -> Column:
        """Return the bucket expression, for callers that count rows in their own aggregation."""
        num_buckets = max(
            MIN_BUCKETS,
            BUCKETS_PER_PARTITION * (tasks or get_shuffle_partitions(spark)),
        )
        return F.expr(f"int(pmod(xxhash64({', '.join(key)}), {num_buckets}))")

    @classmethod
    def from_counts(
        cls, bucket: Column, counts: DataFrame, tasks: int | None = None
    ) -> "HotKeys":
        """Identify hot buckets from precomputed per-bucket row counts."""
        bucket_sizes = dict(counts.collect())
        num_partitions = tasks or get_shuffle_partitions(counts.sparkSession)
        total = sum(bucket_sizes.values())
        threshold = max(
            HARMLESS_ROWS,
            min(total / num_partitions / 2, total / MIN_BUCKETS + ROWS_PER_TASK),
        )
        tasks_needed = {
            b: math.ceil(size / threshold)
            for b, size in bucket_sizes.items()
            if size > threshold
        }
        return cls(
            bucket,
            tasks_needed,
            sum(size for size in bucket_sizes.values() if size <= threshold),
            total,
        )

    def __bool__(self) -> bool:
        return bool(self.tasks_needed)

    @property
    def is_hot(self) -> Column:
        return self.bucket.isin(*self.tasks_needed)

    @property
    def spread(self) -> Column:
        """The salt factor: the number of tasks to spread a row's key across (1 if not hot)."""
        tasks_by_bucket = F.create_map(
            *(F.lit(n) for entry in self.tasks_needed.items() for n in entry)
        )
        return F.when(self.is_hot, tasks_by_bucket[self.bucket]).otherwise(1)


def get_task_count(spark: SparkSession, count: int) -> int:
    """Return the task count for ``count`` rows at no more than ``ROWS_PER_TASK`` each.

    The result is rounded up to a multiple of the core count to balance the load.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(count / num_cores / ROWS_PER_TASK)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
