"""Table input and output with explicit schemas.

CSV is written so that text survives a round trip unchanged: quotes are escaped by
doubling, white space is never trimmed, and empty strings are written as ``""`` so
they read back as empty strings while NULL (an unquoted empty field) reads back as
NULL.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from phototrace import schemas

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    # An unquoted empty field is NULL and a quoted "" is the empty string. The reader
    # only tells them apart when its NULL marker is some other text, so it is set to
    # a character that never occurs on its own in stored fields.
    "nullValue": "\u0000",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the stored tables of ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def format_of(path: str) -> str:
    """CSV or Parquet by the path's suffix, ignoring case; anything else is CSV."""
    lower = path.rstrip("/").lower()
    if lower.endswith(".parquet") or lower.endswith(".pq"):
        return "parquet"
    return "csv"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def read_index(spark: SparkSession, path: str, schema: StructType = schemas.HASH_INDEX) -> DataFrame:
    """Read a stored index (CSV or Parquet by suffix) with a fixed, all-text schema.

    No type inference takes place, so ``007`` stays ``007``. A missing input or an
    input without an ``image_name`` column is an error rather than an empty result.
    """
    if format_of(path) == "parquet":
        stored = spark.read.parquet(path)
        present = set(stored.columns)
    else:
        header = spark.read.options(**{**CSV_READ_OPTIONS, "mode": "PERMISSIVE"}).csv(path)
        present = set(header.columns)
    if "image_name" not in present:
        raise ValueError(f"index at {path} has no image_name column")
    if format_of(path) == "parquet":
        cols = []
        for field in schema.fields:
            if field.name in present:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        return stored.select(*cols)
    on_disk = [f for f in header.columns]
    by_name = {f.name: f for f in schema.fields}
    read_schema = StructType([by_name.get(n, StructField(n, StringType())) for n in on_disk])
    df = read_csv(spark, path, read_schema)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def write_table(df: DataFrame, path: str) -> str:
    """Replace a table by ``df``, as CSV or Parquet by the suffix of its path.

    Any suffix but ``.csv``, ``.parquet`` and ``.pq`` (in any case) is replaced by ``.csv``. Returns the
    path written.
    """
    stem, suffix = os.path.splitext(path)
    path = path if suffix.lower() in (".csv", ".parquet", ".pq") else f"{stem}.csv"
    fmt = format_of(path)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a log table, never rewriting old rows.

    Each append adds part files. A CSV log gets exactly one header line, in ``header.csv``, which
    the append that creates the log writes; the parts have none. In the order of their names the files make up
    one ordinary CSV text. Read it back with :func:`read_csv_log`.
    """
    spark = df.sparkSession
    fmt = format_of(path)
    if fmt == "csv":
        create_file(spark, f"{path}/header.csv", (",".join(_csv_field(c) for c in df.columns) + "\n").encode())
        opts = {**CSV_WRITE_OPTIONS, "header": "false"}
        df.write.mode("append").options(**opts).csv(path)
    else:
        df.write.mode("append").parquet(path)


def _csv_field(name: str) -> str:
    if any(ch in name for ch in ',"\n\r') or name != name.strip():
        return '"' + name.replace('"', '""') + '"'
    return name


def read_csv_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV log written by :func:`append_table` (data parts carry no header)."""
    opts = {**CSV_READ_OPTIONS, "header": "false", "pathGlobFilter": "part-*.csv"}
    return spark.read.options(**opts).schema(schema).csv(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType, files_per_batch: int = 100) -> DataFrame:
    """A stored table as a file stream, whether it is one file or a folder of part files."""
    path = table_path(folder, name)
    fs, hpath = _hadoop_path(spark, path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(folder)


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    return _path_exists(spark, path)


def marker_exists(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> bool:
    return _path_exists(spark, os.path.join(folder, marker))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Child folders of ``folder`` (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files of ``folder`` in order, without hidden ones (none when it does not exist)."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()]
    return sorted(n for n in names if not n.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 file."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> bool:
    """Create a small file whole, or return False if there is one already; of two callers one succeeds.

    The content is written under a hidden name, which a rename then makes final.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        return False
    hidden = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}-{uuid.uuid4().hex}")
    stream = fs.create(hidden, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(hpath.toUri(), conf).rename(hidden, hpath, options)
    except Py4JJavaError as error:
        fs.delete(hidden, False)
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


def convert_format(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite a Parquet table as CSV (or the reverse) and return the row count written."""
    df = spark.read.parquet(source) if format_of(source) == "parquet" else read_csv(
        spark, source, spark.read.options(**CSV_READ_OPTIONS).csv(source).schema
    )
    from pyspark.sql import Observation

    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_table(observed, target)
    return int(obs.get["rows"])
