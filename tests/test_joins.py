"""The salted shuffle path of lookup joins gives the same rows as the broadcast path."""

from __future__ import annotations

import pytest

from panelcast.operators.joins import has_at_most, lookup_join
from tests.compare import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def sides(spark):
    # a hot key holding most rows, repeated rows, a NULL key and a key missing on the small side
    large_rows = [("hot", i % 3) for i in range(300)] + [("cold", 1), ("cold", 1), (None, 5), ("lost", 7)]
    large = spark.createDataFrame(large_rows, "k string, v int")
    small = spark.createDataFrame([("hot", "H"), ("cold", "C"), ("spare", "S")], "k string, label string")
    return large, small


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_broadcast_join(sides, how):
    large, small = sides
    broadcast = lookup_join(large, small, ["k"], how)
    salted = lookup_join(large, small, ["k"], how, max_rows=0, salt_buckets=7)
    assert salted.columns == broadcast.columns
    assert_same_rows(rows_of_spark(salted), rows_of_spark(broadcast), how)


def test_size_check_reads_at_most_one_row_past_the_bound(spark):
    df = spark.range(1000)
    assert has_at_most(df, 1000) and not has_at_most(df, 999)
