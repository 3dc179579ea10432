"""Hash maps flattened into wide index rows."""

from __future__ import annotations

from phototrace.operators.index import flatten_hashes


def test_maps_become_columns_in_the_order_given(spark):
    rows = [("a", "007", None, "u", {"original": "00ff", "rot_5": "x"}), ("b", "1", "2", None, {})]
    records = spark.createDataFrame(rows, "image_name string, job_number string, job_id string, job_url string, hashes map<string,string>")
    wide = flatten_hashes(records, ["original", "rot_m5", "rot_5"])
    assert wide.columns == ["image_name", "job_number", "job_id", "job_url", "original_hash", "rot_m5_hash", "rot_5_hash"]
    assert sorted(map(tuple, wide.collect()), key=str) == [("a", "007", "", "u", "00ff", None, "x"), ("b", "1", "2", "", None, None, None)]
