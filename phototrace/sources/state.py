"""Load and save run state: seen ETags and link bookkeeping.

State is stored as a Parquet table written to a new folder; it counts once its
``_SUCCESS`` marker exists, so a crash mid-save leaves the previous state intact
(atomic save). A missing state loads as an empty table, which makes the next index
run a full rebuild.

State documents in the older single-JSON form (``{"seen": {key: etag}}`` and
``{"links": {key: {url, generated_at, expires_at}}}``) can be imported; the map is
exploded into rows on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from phototrace.schemas import LINK_STATE, SEEN_STATE
from phototrace.sources.tables import marker_exists, path_exists

_LINK_ENTRY = StructType([StructField(n, StringType()) for n in ("url", "generated_at", "expires_at")])


def save_state(state: DataFrame, path: str) -> str:
    """Write state to ``path`` (a new folder); it is valid once ``_SUCCESS`` exists."""
    state.write.mode("errorifexists").parquet(path)
    return path


def _load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, path) or not marker_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def load_seen_state(spark: SparkSession, path: str) -> DataFrame:
    """``key, etag`` rows; empty when the state is missing or was never completed."""
    return _load(spark, path, SEEN_STATE)


def load_link_state(spark: SparkSession, path: str) -> DataFrame:
    """``key, url, generated_at, expires_at``; absent fields load as empty strings."""
    df = _load(spark, path, LINK_STATE)
    return df.select("key", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("url", "generated_at", "expires_at")])


def import_seen_json(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a ``{"seen": {key: etag}}`` document; missing file gives no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SEEN_STATE)
    schema = StructType([StructField("seen", MapType(StringType(), StringType()))])
    doc = spark.read.schema(schema).option("multiLine", "true").json(path)
    return doc.select(F.explode("seen").alias("key", "etag"))


def import_link_json(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a ``{"links": {key: {...}}}`` document; absent fields become ``""``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LINK_STATE)
    schema = StructType([StructField("links", MapType(StringType(), _LINK_ENTRY))])
    doc = spark.read.schema(schema).option("multiLine", "true").json(path)
    rows = doc.select(F.explode("links").alias("key", "entry"))
    return rows.select(
        "key", *[F.coalesce(F.col(f"entry.{c}"), F.lit("")).alias(c) for c in ("url", "generated_at", "expires_at")]
    )
