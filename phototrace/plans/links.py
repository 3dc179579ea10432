"""Renew signed download links for every indexed image.

Keys due at ``as_of`` are signed on executors, then the link state and the link
index are committed together: both go into one dataset (a ``table`` column says
which), written once, so a crash can never leave one updated without the other.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototrace.operators.links import (
    distinct_keys,
    keep_latest_links,
    links_as_state,
    links_due,
    merge_links,
    sign_links,
    state_as_links,
    upsert_link_state,
)
from phototrace.schemas import LINK_INDEX
from phototrace.sources.tables import format_of, path_exists, read_csv, read_index, write_table


@dataclass
class LinkSettings:
    bucket: str
    region: str
    access_key: str
    secret_key: str
    endpoint: str | None = None
    expiry_days: int = 7

    def endpoint_url(self) -> str:
        return self.endpoint or f"https://{self.bucket}.objects.example.net"

    def __repr__(self) -> str:
        return f"LinkSettings(bucket={self.bucket!r}, region={self.region!r}, expiry_days={self.expiry_days})"


@dataclass
class LinkResult:
    commit_path: str
    renewed: int

    def state(self, spark: SparkSession) -> DataFrame:
        return state_of_commit(spark, self.commit_path)

    def index(self, spark: SparkSession) -> DataFrame:
        return index_of_commit(spark, self.commit_path)


def state_of_commit(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.parquet(path).where(F.col("table") == "state")
    return links_as_state(rows.drop("table"))


def index_of_commit(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("table") == "index").drop("table")


def refresh_links(
    spark: SparkSession,
    index: DataFrame,
    link_state: DataFrame,
    link_index: DataFrame | None,
    as_of: datetime,
    settings: LinkSettings,
    run_dir: str,
) -> LinkResult:
    """Sign every due key and commit the new state and merged link index together."""
    if "image_name" not in index.columns:
        raise ValueError("index has no image_name column")
    keys = distinct_keys(index)
    due = links_due(keys, link_state, as_of, settings.expiry_days)
    signed_path = f"{run_dir}/signed"
    sign_links(
        due, as_of, settings.expiry_days, settings.endpoint_url(), settings.region, settings.access_key, settings.secret_key
    ).write.mode("errorifexists").parquet(signed_path)
    new_links = spark.read.parquet(signed_path)
    renewed = new_links.count()
    old_index = link_index if link_index is not None else spark.createDataFrame([], LINK_INDEX)
    merged = merge_links(old_index, new_links)
    new_state = state_as_links(upsert_link_state(link_state, new_links))
    commit = merged.withColumn("table", F.lit("index")).unionByName(new_state.withColumn("table", F.lit("state")))
    commit_path = f"{run_dir}/links_commit"
    commit.write.mode("errorifexists").parquet(commit_path)
    return LinkResult(commit_path, renewed)


def carry_over_links(spark: SparkSession, target: str, sibling: str, new_links: DataFrame | None = None) -> DataFrame:
    """Create a missing link index from its sibling in the other format.

    When ``target`` does not exist and nothing new was issued, the sibling's rows are
    merged (one per image) and written to ``target`` in the target's own format. An
    unreadable sibling fails the run rather than silently dropping old links.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    if not path_exists(spark, sibling):
        raise FileNotFoundError(f"neither {target} nor {sibling} exists")
    old = read_index(spark, sibling, LINK_INDEX)
    merged = merge_links(old, new_links) if new_links is not None else keep_latest_links(old)
    write_table(merged, target)
    return read_link_index(spark, target)


def read_link_index(spark: SparkSession, path: str) -> DataFrame:
    if format_of(path) == "parquet":
        return spark.read.schema(LINK_INDEX).parquet(path)
    return read_csv(spark, path, LINK_INDEX)
