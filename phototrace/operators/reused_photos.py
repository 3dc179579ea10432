"""Photos of a job that were stored earlier under another job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phototrace.functions.hashes import hamming, parse_hash
from phototrace.operators.index import unpivot_hashes
from phototrace.operators.matching import hamming_value_pairs
from phototrace.schemas import BASIC_HASH_COLUMNS


def _two_earliest(sources: DataFrame) -> DataFrame:
    """For each ``hash`` the earliest ``source`` of two different jobs: enough to serve an image of any job."""
    per_job = sources.groupBy("hash", "source_job").agg(F.min("source").alias("source"))
    order = Window.partitionBy("hash").orderBy("source")
    return per_job.withColumn("place", F.row_number().over(order)).where("place <= 2").drop("place")


def earlier_sources(images: DataFrame, threshold: int = 5) -> DataFrame:
    """For each image the earliest similar image of another job that is older: ``image_name, source_image, distance``.

    ``images`` has ``image_name, job_number, last_modified`` and the basic hash columns. Two images are similar if the original
    hash of one lies within ``threshold`` bits of any basic hash of the other. Of equally old sources the least name counts.

    Pairs of images are never listed: each hash value passes on only the earliest images of two jobs, so a picture
    that a third of all images show costs no more than any other.
    """
    source = F.struct(F.col("last_modified"), F.col("image_name")).alias("source")
    basic = unpivot_hashes(images, ["image_name", "job_number", "last_modified"], BASIC_HASH_COLUMNS)
    originals = basic.where("hash_key = 'original_hash'")
    pairs = hamming_value_pairs(originals.select("hash"), basic.select("hash"), threshold).checkpoint()

    def found(holders: DataFrame, own: str, others: DataFrame, other: str) -> DataFrame:
        earliest = _two_earliest(others.select("hash", F.col("job_number").alias("source_job"), source))
        near = pairs.select(F.col(own).alias("to"), F.col(other).alias("hash")).join(earliest.hint("merge"), "hash")
        reached = _two_earliest(near.select(F.col("to").alias("hash"), "source_job", "source"))
        return holders.join(reached.hint("merge"), "hash").where("source_job != job_number and source.last_modified < last_modified").select("image_name", "source")

    both = found(originals, "left_hash", basic, "right_hash").unionByName(found(basic, "right_hash", originals, "left_hash"))
    best = both.groupBy("image_name").agg(F.min("source").alias("source")).select("image_name", F.col("source.image_name").alias("source_image"))

    def hashes(side: str) -> Column:
        return F.struct(*[parse_hash(F.col(c)).alias(c) for c in BASIC_HASH_COLUMNS]).alias(side)

    held = best.join(images.select("image_name", hashes("a")), "image_name").join(images.select(F.col("image_name").alias("source_image"), hashes("b")), "source_image")
    distances = [hamming(f"{x}.original_hash", f"{y}.{c}") for x, y in (("a", "b"), ("b", "a")) for c in BASIC_HASH_COLUMNS]
    return held.select("image_name", "source_image", F.least(*distances).alias("distance"))


def reused_photo_report(compacted: DataFrame, manifest: DataFrame, links: DataFrame, threshold: int = 5) -> DataFrame:
    """Images with an earlier source under another job, with both jobs' URLs and the links to both images.

    ``manifest`` gives job and time of the listed images, ``links`` one link per image.
    """
    listed = manifest.select(F.col("key").alias("image_name"), "job_number", "job_url", "last_modified")
    images = compacted.select("image_name", *BASIC_HASH_COLUMNS).join(listed, "image_name")
    link = links.select("image_name", F.col("presigned_url").alias("image_link"))
    own = listed.select("image_name", "job_number", "job_url").join(link, "image_name", "left")
    source = own.toDF("source_image", "source_job", "source_url", "source_link")
    found = earlier_sources(images, threshold).join(own, "image_name").join(source, "source_image")
    return found.select("image_name", "job_number", "job_url", "source_image", "source_job", "source_url", "distance", "image_link", "source_link")
