"""Tests that records are delivered to their bucket exactly once and packets stay large at any bucket count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gatehouse.llm.arrays import splitmix64_mix
from gatehouse.llm.packets import PacketRouter, unpack_records
from tests.builders import collect_sorted_rows

WIDE, NARROW = {"wide": "<i8"}, {"narrow": "<i4"}
# 100 TB of data at 8 MB per bucket.
LARGE_BUCKET_COUNT = 12_500_000


@pytest.mark.parametrize(("buckets", "fan_out"), [(1, 1), (7, 7), (7, 2), (9, 3)])
def test_delivers_each_record_to_bucket_for_its_routing_key(spark, buckets, fan_out):
    router = PacketRouter((WIDE, NARROW), buckets, fan_out)
    batches = [np.arange(start, 4 * start) - 50 for start in range(40)]
    packed_batches = [
        router.pack({field: values}, values)
        for values in batches
        for field in WIDE | NARROW
    ]

    def unpack_bucket(packets):
        wide = unpack_records(packets, WIDE)["wide"]
        narrow = unpack_records(packets, NARROW)["narrow"]
        bucket_ids = np.full(len(wide), packets["key"][0].as_py())
        return pa.table(
            {"bucket": bucket_ids, "wide": np.sort(wide), "narrow": np.sort(narrow)}
        )

    packets_df = spark.createDataFrame(
        pa.Table.from_batches(packed_batches).combine_chunks()
    )
    received_df = router.deliver(
        packets_df, unpack_bucket, "bucket bigint, wide bigint, narrow int"
    )
    values = np.concatenate(batches)
    assert Counter(collect_sorted_rows(received_df)) == Counter(
        zip(splitmix64_mix(values) % np.uint64(buckets), values, values)
    )


def test_packets_stay_large_with_millions_of_buckets():
    values = np.arange(1_000_000)
    packets = PacketRouter((WIDE,), LARGE_BUCKET_COUNT).pack({"wide": values}, values)
    assert len(values) / len(packets) > 250


def test_relay_assignment_is_balanced_and_independent_of_record_order():
    router = PacketRouter((WIDE,), LARGE_BUCKET_COUNT)
    routing_keys = np.zeros(10, np.int64)

    def get_relay_key(values):
        return router.pack({"wide": values}, routing_keys)["key"][0].as_py()

    batches = np.arange(5000).reshape(-1, 10)
    assert max(Counter(map(get_relay_key, batches)).values()) <= 4
    assert list(map(get_relay_key, batches)) == list(
        map(get_relay_key, batches[:, ::-1])
    )
