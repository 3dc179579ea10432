"""Rows with wanted keys always pass the bitmap, and few others do."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from phototrace.operators import key_filter
from phototrace.operators.key_filter import possible_rows


@pytest.mark.parametrize("most", [1 << 28, 1 << 15])
def test_wanted_rows_pass(spark, monkeypatch, most):
    monkeypatch.setattr(key_filter, "MOST_BITS", most)
    rows = spark.range(20_000).select(F.concat(F.lit("photo "), "id").alias("key"), F.col("id").alias("size.px"), F.lit(b"x").alias("content"))
    rows = rows.unionByName(spark.createDataFrame([(None, 1, b"y")], "key string, `size.px` long, content binary"))
    wanted = rows.where("`size.px` % 7 = 0").select("key", F.lit(1).alias("content"))
    found = possible_rows(rows, "key", wanted)
    assert found.columns == rows.columns
    sizes = {r["size.px"] for r in found.collect()}
    assert set(range(0, 20_000, 7)) <= sizes
    assert len(sizes) < 2858 + (20_000 / 20 if most > 1 << 20 else 3000)


def test_no_keys_and_no_rows(spark):
    rows = spark.createDataFrame([("a", 1)], "key string, n int")
    assert possible_rows(rows, "key", rows.where("false")).count() == 0
    assert possible_rows(rows.where("false"), "key", rows).count() == 0
    assert possible_rows(rows, "key", rows.unionByName(rows)).count() == 1
