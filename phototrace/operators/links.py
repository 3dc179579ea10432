"""Signed download links: which keys are due, signing, and merging link tables.

Every run uses one ``as_of`` instant, so all keys are judged against the same clock.
Link state and link index are both keyed tables; merging is an anti-join plus union
or a ``max_by`` aggregation, never a driver-side dictionary.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from phototrace.functions.sigv4 import Presigner
from phototrace.functions.times import parse_iso_utc
from phototrace.schemas import LINK_INDEX, LINK_STATE
from phototrace.session import ship_package

log = logging.getLogger(__name__)

STATUSES = ["fresh", "missing", "unparsable", "expired"]


def as_of_micros(as_of: datetime) -> int:
    as_of = as_of.astimezone(timezone.utc)
    delta = as_of - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def distinct_keys(index: DataFrame) -> DataFrame:
    """Distinct non-NULL ``image_name`` values of an index."""
    return index.where(F.col("image_name").isNotNull()).select("image_name").distinct()


def link_status(keys: DataFrame, state: DataFrame, as_of: datetime, expiry_days: int = 7) -> DataFrame:
    """Each key's link status at ``as_of``: fresh, missing, unparsable or expired.

    A link is expired when ``as_of - generated_at >= expiry_days`` (exactly the expiry
    age is due). ``generated_at`` must be ISO 8601 with a zone; anything else is
    unparsable. The stored ``expires_at`` is not consulted.
    """
    st = state.select(F.col("key").alias("image_name"), F.col("generated_at"), F.lit(True).alias("_has"))
    ts = parse_iso_utc(F.col("generated_at"))
    limit = as_of_micros(as_of) - int(expiry_days) * 86_400_000_000
    status = (
        F.when(F.col("_has").isNull(), "missing")
        .when(ts.isNull(), "unparsable")
        .when(F.unix_micros(ts) <= F.lit(limit), "expired")
        .otherwise("fresh")
    )
    return keys.join(st, "image_name", "left").select("image_name", status.alias("status"))


def links_due(keys: DataFrame, state: DataFrame, as_of: datetime, expiry_days: int = 7) -> DataFrame:
    """Keys whose link must be (re)issued, with the reason."""
    return (
        link_status(keys, state, as_of, expiry_days)
        .where(F.col("status") != "fresh")
        .select("image_name", F.col("status").alias("reason"))
    )


def link_status_report(keys: DataFrame, state: DataFrame, as_of: datetime, expiry_days: int = 7) -> DataFrame:
    """Number of keys per status, every status present (0 included)."""
    spark = keys.sparkSession
    counts = link_status(keys, state, as_of, expiry_days).groupBy("status").agg(F.count(F.lit(1)).alias("keys"))
    all_statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    return F.broadcast(all_statuses).join(counts, "status", "left").select(
        "status", F.coalesce(F.col("keys"), F.lit(0)).cast("long").alias("keys")
    )


def sign_links(
    due: DataFrame,
    as_of: datetime,
    expiry_days: int,
    endpoint: str,
    region: str,
    access_key: str,
    secret_key: str,
) -> DataFrame:
    """A presigned GET URL for every due key, valid ``expiry_days`` days.

    Output: ``image_name, presigned_url, generated_at, expires_at`` with both times
    written ``yyyy-MM-ddTHH:mm:ss[.ffffff]Z``. A key that cannot be signed is dropped
    and counted in the task log; URLs and key material are never logged.
    """
    as_of = as_of.astimezone(timezone.utc)
    signer = Presigner(endpoint, region, access_key, secret_key, as_of, int(expiry_days) * 86400)
    generated = _iso(as_of)
    expires = _iso(as_of + timedelta(days=int(expiry_days)))
    schema = StructType([StructField(c, StringType()) for c in ("image_name", "presigned_url", "generated_at", "expires_at")])
    arrow_schema = pa.schema([pa.field(f.name, pa.string()) for f in schema.fields])

    def run(batches):
        for batch in batches:
            names, urls = [], []
            for key in batch.column(0).to_pylist():
                try:
                    urls.append(signer.url(key))
                    names.append(key)
                except Exception as exc:
                    # The object key and the error kind only; never the URL or any key.
                    log.warning("dropped object key %r: signing failed (%s)", key, type(exc).__name__)
            n = len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(urls, pa.string()), pa.array([generated] * n, pa.string()), pa.array([expires] * n, pa.string())],
                schema=arrow_schema,
            )

    ship_package(due.sparkSession)
    return due.select("image_name").mapInArrow(run, schema)


def _iso(when: datetime) -> str:
    when = when.astimezone(timezone.utc)
    text = when.strftime("%Y-%m-%dT%H:%M:%S")
    if when.microsecond:
        text += f".{when.microsecond:06d}"
    return text + "Z"


def _link_order(priority=None):
    ts = parse_iso_utc(F.col("generated_at"))
    parts = [] if priority is None else [priority.alias("p")]
    parts += [
        ts.isNotNull().alias("ok"),
        F.coalesce(F.unix_micros(ts), F.lit(0)).alias("t"),
        F.col("presigned_url").alias("u"),
        F.coalesce(F.col("expires_at"), F.lit("")).alias("e"),
    ]
    return F.struct(*parts)


def keep_latest_links(link_index: DataFrame) -> DataFrame:
    """One row per image: the latest parseable ``generated_at`` wins, then the greatest URL."""
    cols = [f.name for f in LINK_INDEX.fields]
    return (
        link_index.where(F.col("image_name").isNotNull())
        .groupBy("image_name")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), _link_order()).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def merge_links(old_index: DataFrame, new_links: DataFrame) -> DataFrame:
    """Merge new links into an old link index: one row per image, a new link wins.

    Among old rows the choice follows :func:`keep_latest_links`.
    """
    cols = [f.name for f in LINK_INDEX.fields]
    both = old_index.select(*cols, F.lit(0).alias("_p")).unionByName(new_links.select(*cols, F.lit(1).alias("_p")))
    return (
        both.where(F.col("image_name").isNotNull())
        .groupBy("image_name")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), _link_order(F.col("_p"))).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def links_as_state(links: DataFrame) -> DataFrame:
    return links.select(
        F.col("image_name").alias("key"), F.col("presigned_url").alias("url"), "generated_at", "expires_at"
    )


def state_as_links(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("key").alias("image_name"), F.col("url").alias("presigned_url"), "generated_at", "expires_at"
    )


def upsert_link_state(state: DataFrame, new_links: DataFrame) -> DataFrame:
    """Insert or replace the state entry of every renewed key; never delete."""
    cols = [f.name for f in LINK_STATE.fields]
    fresh = links_as_state(new_links)
    return state.select(*cols).join(fresh.select("key"), "key", "left_anti").unionByName(fresh.select(*cols))


