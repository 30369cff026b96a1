"""The external shuffle preserves every row, balances the shards and permutes uniformly."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from resow.llm import queries, sharding
from resow.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    pack_int,
    spark_hash,
    table,
    sorted_rows,
    with_edge_case_rows,
    write_corpus,
)

ROWS = with_edge_case_rows([f"text {n}" for n in range(400)]) + [(7, "a hot row")] * 200


def collect_in_order(sharded_df) -> list[tuple]:
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    return [(row.doc_id, row.text) for row in rows]


@pytest.mark.parametrize(("size", "shards"), [(len(ROWS), 8), (3, 8), (16, 8), (5, 1)])
def test_each_row_gets_one_slot_in_balanced_shards(spark, size, shards):
    rows = shuffle_into_shards(
        table(spark, ROWS[:size]), shards, bucket_bytes=9000
    ).collect()
    assert sorted_rows(row[:2] for row in rows) == sorted_rows(ROWS[:size])
    counts = [len(range(shard, size, shards)) for shard in range(shards)]
    expected_slots = [
        (shard, slot) for shard in range(shards) for slot in range(counts[shard])
    ]
    assert sorted(row[2:] for row in rows) == expected_slots


def test_shuffle_is_deterministic_per_seed_and_well_mixed(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(sharding, "COPIES_AT_ONCE", 16)
    baseline, repartitioned, reseeded = (
        collect_in_order(shuffle_into_shards(docs, 4, seed, bucket_bytes=9000))
        for docs, seed in [
            (table(spark, ROWS), 1),
            (table(spark, ROWS[::-1]).repartition(5), 1),
            (table(spark, ROWS), -2),
        ]
    )
    assert baseline == repartitioned != reseeded
    is_hot = np.array([row == ROWS[-1] for row in baseline])
    assert all(0.2 < quarter.mean() < 0.45 for quarter in np.array_split(is_hot, 4))
    ids = [doc_id for doc_id, text in baseline if text == f"text {doc_id}"]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.15


def test_order_matches_single_process_two_pass_shuffle(spark):
    seed, bucket_bytes = 5, 9000
    total_bytes = sum(
        len((text or "").encode()) + sharding.ROW_OVERHEAD for _, text in ROWS
    )
    buckets = [[] for _ in range(math.ceil(total_bytes / bucket_bytes))]
    for (doc_id, text), copies in Counter(ROWS).items():
        fields = [pack_int(doc_id, 8), None if text is None else text.encode()]
        parts = [
            part for field in fields for part in (pack_int(field is None, 4), field)
        ]
        digests = [
            spark_hash(name.encode(), *parts) for name in sharding.DIGEST_COLUMNS
        ]
        for copy in range(copies):
            row_hash = spark_hash(
                pack_int(seed, 4), *(pack_int(value, 8) for value in (*digests, copy))
            )
            buckets[row_hash % len(buckets)].append(
                (copy, *reversed(digests), doc_id, text)
            )
    for bucket_id, bucket in enumerate(buckets):
        bucket.sort()
        fisher_yates(bucket, np.random.default_rng([seed, bucket_id]))
    expected = [record[-2:] for bucket in buckets for record in bucket]
    assert (
        collect_in_order(shuffle_into_shards(table(spark, ROWS), 8, seed, bucket_bytes))
        == expected
    )


def test_fisher_yates_permutations_are_uniform():
    rng, counts = np.random.default_rng(0), Counter()
    for _ in range(6000):
        fisher_yates(items := [1, 2, 3], rng)
        counts[tuple(items)] += 1
    assert len(counts) == 6 and all(900 < count < 1100 for count in counts.values())


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    docs = table(spark, ROWS[:300]).selectExpr("*", "map('key', doc_id) AS details")
    write_shards(
        shuffle_into_shards(docs, 3, bucket_bytes=5000), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(100)) and len(files) > 1


def test_shard_manifest_has_sizes_and_checksums(spark, tmp_path):
    manifest_df = queries.shuffled_shards(spark, write_corpus(tmp_path, documents=ROWS))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw), "rows", None) for doc_id, raw in encoded
    ]
    assert sorted_rows(manifest_df.drop("shard", "slot")) == sorted_rows(expected)
