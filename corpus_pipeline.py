"""From raw documents to token ids for training, in five stages.

``STAGES`` names the stages and their functions. Each takes a session, the documents its
predecessor kept and the folder of stored tables, and returns a DataFrame that is written as
Parquet and read again as the next one's documents. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototrace.llm.bpe import encode_and_decode, tokenizer_text
from phototrace.llm.mixing import mix_sources
from phototrace.llm.ngram_join import near_duplicates
from phototrace.llm.passages import remove_repeated_passages
from phototrace.llm.quality import classify
from phototrace.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return classify(docs, labels).where("predicted = 1").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the least id.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    others = near_duplicates(docs).where("class_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out passages of 50 words that an earlier document has; every document stays."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def order_by_mixture(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the documents in the order of the source mixture; small sources come more than once."""
    return mix_sources(docs).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text again.

    Readers of Parquet may return its files in any order. ``position`` is the place that a
    document has in the stored files, so sorting by it gives the order of the mixture.
    """
    tokenizer = tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    number = [F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("int") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    position = F.struct(number[0].alias("part"), number[1].alias("file"), F.col("_metadata.row_index").alias("row"))
    encoded = encode_and_decode(docs.select("doc_id", "source", "text", position.alias("position")), tokenizer)
    return encoded.select("position", "doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", order_by_mixture),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents; what each returns stays in the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
