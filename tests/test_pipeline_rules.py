"""Index builds, link refresh and the run summary on stored tables, checked rule by rule."""

from __future__ import annotations

import re

from phototrace import catalog, oracles
from tests.compare import  rows_of_spark

SQL = oracles.all_sql()
HEX16 = re.compile(r"^[0-9a-f]{16}$")


def test_resume_and_stream_match_batch_build(spark, sf001):
    want = sorted(rows_of_spark(catalog.build_hash_index(spark, sf001)))
    assert sorted(rows_of_spark(catalog.resume_hash_index(spark, sf001, slice_size=50))) == want
    from phototrace.streaming import updates

    assert sorted(rows_of_spark(updates.stream_index_updates(spark, sf001))) == want
    links_batch = sorted(rows_of_spark(catalog.refresh_links(spark, sf001)))
    assert sorted(rows_of_spark(updates.stream_link_refresh(spark, sf001))) == links_batch
