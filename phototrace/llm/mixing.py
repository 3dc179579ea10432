"""Documents of many sources interleaved so that every prefix keeps to target weights.

Each source deals its documents into blocks. With weight w, its block number n may start
at slot floor(n / w) and must be placed before slot ceil((n + 1) / w). Every slot takes the
released block with the earliest deadline. As the weights add up to 1, all deadlines hold,
and at any slot each source is less than one block away from its share.

Weights are rounded to whole numbers of slots in a period of four million, one at least. After a
period every source has exactly its number, so the schedule starts over: the driver makes one
period at most, however many documents there are, and Spark repeats it. Rounding moves a source by
less than a block per period. The documents themselves are numbered and placed in parallel.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phototrace.session import new_run_dir

BROADCAST_SOURCES = 10_000
PART_DOCS = 1000
PERIOD = 4_000_000
STORED_SLOTS = 500_000
ROW_SLOTS = 10_000
LISTED_LAPS = 1000
STORED = "slot long, ids array<int>, numbers array<long>"


def earliest_deadline_first(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int]]:
    """The source and its block number for each slot, until every source has placed all its blocks.

    A source that runs out goes on counting. Whole numbers keep releases and deadlines exact.
    """
    scale = 2.0 ** (60 - math.frexp(max(weights, default=1))[1])  # a power of two leaves whole weights exact
    shares = [max(1, int(w * scale)) for w in weights]
    whole = sum(shares)
    waiting = [(0, -(-whole // share), i) for i, share in enumerate(shares)]
    released: list[tuple[int, int]] = []
    placed = [0] * len(shares)
    unfinished = len(shares)
    slot = 0
    while unfinished:
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(released, heapq.heappop(waiting)[1:])
        i = heapq.heappop(released)[1]
        yield i, placed[i]
        placed[i] += 1
        unfinished -= placed[i] == blocks[i]
        heapq.heappush(waiting, (placed[i] * whole // shares[i], -(-(placed[i] + 1) * whole // shares[i]), i))
        slot += 1


def period_quotas(weights: list[float], period: int) -> list[int]:
    """The slots of each source in a period: one at least, and ``period`` in all."""
    whole = sum(weights)
    exact = [w / whole * period for w in weights]
    quotas = [max(1, int(x)) for x in exact]
    while left := period - sum(quotas):
        step = 1 if left > 0 else -1
        furthest_off = sorted((i for i, q in enumerate(quotas) if q + step > 0), key=lambda i: step * (quotas[i] - exact[i]))
        for i in furthest_off[: abs(left)]:
            quotas[i] += step
    return quotas


def _schedule(spark: SparkSession, sources: DataFrame, quotas: list[int], blocks: list[int]) -> DataFrame:
    """One row per slot: ``id, block, lap, slot``; a source that runs out begins its next lap with block 0.

    ``sources`` has ``id, quota, blocks``.
    """
    folder, period = new_run_dir(spark, "mixture"), sum(quotas)
    slots = itertools.islice(earliest_deadline_first(quotas, blocks), period)
    at = end = 0
    while piece := list(itertools.islice(slots, STORED_SLOTS)):
        rows = [(at + k, *map(list, zip(*piece[k : k + ROW_SLOTS]))) for k in range(0, len(piece), ROW_SLOTS)]
        spark.createDataFrame(rows, STORED).write.mode("append").parquet(folder)
        # The last block of a source stands in this place of a later period, or of this one.
        for slot, (i, n) in enumerate(piece, at):
            periods, place = divmod(blocks[i] - 1, quotas[i])
            if n == place:
                end = max(end, periods * period + slot + 1)
        at += len(piece)
    periods = -(-end // period)
    stored = spark.read.schema(STORED).parquet(folder).repartition(periods, "slot")
    places = stored.select("slot", F.posexplode(F.arrays_zip("ids", "numbers")).alias("place", "of"))
    places = places.select(F.col("of.ids").alias("id"), F.col("of.numbers").alias("number"), (F.col("slot") + F.col("place")).alias("slot"))
    every = places.join(sources.select("id", "quota", "blocks"), "id").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(periods - 1))))
    number = F.col("number") + F.col("turn") * F.col("quota")
    every = every.select("id", (number % F.col("blocks")).alias("block"), F.floor(number / F.col("blocks")).alias("lap"), (F.col("slot") + F.col("turn") * F.lit(period).cast("long")).alias("slot"))
    return every.where(F.col("slot") < end)


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.9, block_docs: int = 16) -> DataFrame:
    """The documents in the order of the mixture, with the column ``slot`` added.

    ``weights`` gives the share of each source; sources without one get no slot. If it is
    None, shares follow document counts to the power ``smoothing``, which lifts small
    sources.

    A source that runs out begins anew, until every source has been used in full: each
    document of a weighted source appears at least once, and more often where its source
    is smaller than its share. Documents are dealt by a hash of id and text into blocks of
    ``block_docs``; only the last block of a source may hold fewer.

    A null source is a source of its own, which weights name "". Repeated rows are all kept;
    null or empty texts are documents like others; an empty table gives no rows. Further
    columns pass unchanged, but one named ``slot`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("slot")
    # One row per source; there are as many as the corpus has feeds, not documents.
    sizes = [(r.source, r.n) for r in docs.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()]
    sizes.sort(key=lambda s: (s[0] is not None, s[0]))
    wanted = [(source, n, float(n) ** smoothing if weights is None else float(weights.get(source or "", 0))) for source, n in sizes]
    wanted = [s for s in wanted if s[2] > 0]
    if not wanted:
        return docs.withColumn("slot", F.lit(None).cast("long")).where("false")
    blocks = [-(-n // block_docs) for _, n, _ in wanted]
    quotas = period_quotas([w for *_, w in wanted], max(PERIOD, 1000 * len(wanted)))
    rows = [(i, source, -(-n // PART_DOCS), quotas[i], blocks[i]) for i, (source, n, _) in enumerate(wanted)]
    sources = spark.createDataFrame(rows, "id int, mixed_source string, parts long, quota long, blocks long")
    if len(wanted) <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    schedule = _schedule(spark, sources, quotas, blocks)

    # A document's number in its source: those in earlier parts, and those before it in its own part.
    # Its own columns are kept apart, so that they may have any names.
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("drawn"))
    dealt = packed.join(sources, F.col("doc.source").eqNullSafe(F.col("mixed_source"))).select("doc", "id", F.pmod("drawn", "parts").alias("part"), "drawn")
    earlier = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("id", "part").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    held = F.sequence(F.floor(F.col("before") / block_docs), F.floor((F.col("before") + F.col("n") - 1) / block_docs))
    # A small source with a large weight has many laps. Each row lists the slots of some of them only;
    # in the last such row the blocks at the end of the source may be missing.
    slots = schedule.groupBy("id", "block", F.floor(F.col("lap") / LISTED_LAPS).alias("laps")).agg(F.collect_list("slot").alias("slots"))
    places = parts.select("id", "part", "before", F.explode(held).alias("block")).join(slots, ["id", "block"])
    places = places.groupBy("id", "part", "before", "laps").agg(F.sort_array(F.collect_list(F.struct("block", "slots"))).alias("places"))
    numbered = dealt.withColumn("number", F.row_number().over(Window.partitionBy("id", "part").orderBy("drawn")) - 1)
    own = F.floor((F.col("before") + F.col("number")) / block_docs) - F.floor(F.col("before") / block_docs)
    mixed = numbered.join(places, ["id", "part"]).select("doc", "drawn", F.explode(F.get("places", own.cast("int"))["slots"]).alias("slot"))
    return mixed.orderBy("slot", "drawn").select("doc.*", "slot")


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents by source, with small sources lifted a little."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
