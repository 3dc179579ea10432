"""The main run: build the index incrementally, then refresh links over the result."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototrace.operators.index import compact_index
from phototrace.operators.links import distinct_keys, links_due
from phototrace.plans.indexing import IndexInputs, IndexSettings, RunResult, build_index, output_columns
from phototrace.plans.links import LinkResult, LinkSettings, refresh_links


@dataclass
class MainRun:
    index: RunResult
    links: LinkResult
    index_frame: DataFrame


def current_index(spark: SparkSession, inputs: IndexInputs, settings: IndexSettings, result: RunResult) -> DataFrame:
    """The index a run leaves behind: the written one, else the compacted stored one."""
    if result.wrote:
        return spark.read.parquet(result.index_path)
    if inputs.hash_index is None:
        return spark.createDataFrame([], "image_name string")
    cols = [c for c in output_columns(settings.mode) if c in inputs.hash_index.columns]
    return compact_index(inputs.hash_index).select(*cols)


def run_index_and_links(
    spark: SparkSession,
    inputs: IndexInputs,
    settings: IndexSettings,
    link_state: DataFrame,
    link_index: DataFrame | None,
    as_of: datetime,
    link_settings: LinkSettings,
    run_dir: str,
    failure_log: str | None = None,
) -> MainRun:
    """Index build, then link refresh over the index it produced, in one session.

    The link step runs even when nothing was hashed or every image failed.
    """
    result = build_index(spark, inputs, settings, f"{run_dir}/index_run", failure_log)
    index = current_index(spark, inputs, settings, result)
    links = refresh_links(spark, index, link_state, link_index, as_of, link_settings, f"{run_dir}/link_run")
    return MainRun(result, links, index)


def run_summary(spark: SparkSession, run: MainRun, stored_index_rows: int, link_state: DataFrame, as_of: datetime, expiry_days: int) -> DataFrame:
    """One row of run counts: discovered, to do, succeeded, failed, written,
    duplicates removed (stored plus written rows minus final rows) and links renewed."""
    c = run.index.counts
    final_rows = run.index_frame.count()
    renewed = links_due(distinct_keys(run.index_frame), link_state, as_of, expiry_days).count()
    row = (
        c.get("discovered", 0),
        c.get("todo", 0),
        c.get("succeeded", 0),
        c.get("failed", 0),
        c.get("written", 0),
        stored_index_rows + c.get("written", 0) - final_rows,
        renewed,
    )
    schema = "discovered bigint, todo bigint, succeeded bigint, failed bigint, written bigint, duplicates_removed bigint, links_renewed bigint"
    return spark.createDataFrame([row], schema).select(*[F.col(n) for n in schema.replace(" bigint", "").split(", ")])
