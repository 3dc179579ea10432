"""What the vector searches share: usable vectors, matrices of them, and the final ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True for a vector of at least one component, all of them numbers within range."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def one_each(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` with one row per id: of several vectors under one id the least."""
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; components that shorter vectors lack are zero."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy()
    flat = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width), flat.dtype)
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best hits of each query, ties to the smaller id; a vector counts once."""
    once = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
