"""Parquet sources and sinks for the processed contracts table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contractlens.schemas import PROCESSED_COLUMNS


def write_processed(processed: DataFrame, path: str) -> None:
    """Replace the processed contracts table at ``path``."""
    processed.select(*PROCESSED_COLUMNS).write.mode("overwrite").parquet(path)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read a processed contracts table written by :func:`write_processed`."""
    return spark.read.parquet(path).select(*PROCESSED_COLUMNS)


def load_lake_prefix(spark: SparkSession, uri: str) -> DataFrame:
    """Every ``.parquet`` file under ``uri``, recursively, as one table.

    Markers such as ``_SUCCESS``, checksum files and other files are ignored.
    Works on any Hadoop file system URI (local, HDFS, object stores with their
    connector). A prefix without any Parquet file raises instead of returning
    an empty table, so a broken upload is never mistaken for "no contracts".

    Files may differ: amounts may be stored as any kind of number, and a file
    without one of the columns has nulls there. A value of another kind is an error
    that names the file.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such prefix: {uri}")
    listed, files = fs.listFiles(hadoop_path, True), []
    while listed.hasNext():
        path = listed.next().getPath()
        if path.getName().endswith(".parquet"):
            files.append(path.toString())
    if not files:
        raise FileNotFoundError(f"no Parquet file under {uri}")
    reader = spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    try:
        return _as_processed(reader.option("mergeSchema", "true").parquet(uri), uri)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    # Types differ. One footer is read for each file, several at a time; files of one schema are read together.
    with ThreadPoolExecutor(16) as pool:
        schemas = list(pool.map(lambda file: spark.read.parquet(file).schema, files))
    alike: dict[str, list[str]] = {}
    for file, schema in zip(files, schemas, strict=True):
        alike.setdefault(schema.json(), []).append(file)
    return reduce(DataFrame.unionByName, (_as_processed(spark.read.parquet(*group), group[0]) for group in alike.values()))


def _as_processed(rows: DataFrame, source: str) -> DataFrame:
    """The columns of a processed table, with its types."""
    found = {field.name: field.dataType for field in rows.schema.fields}
    if not found.keys() & set(PROCESSED_COLUMNS):
        raise ValueError(f"{source} has none of the columns of processed contracts")
    columns = []
    for name in PROCESSED_COLUMNS:
        wanted = T.DoubleType() if name == "estimated_value" else T.StringType()
        kind = found.get(name, wanted)
        if kind != wanted and not (isinstance(kind, T.NumericType) and isinstance(wanted, T.DoubleType)):
            raise ValueError(f"{source}: {name} is {kind.simpleString()}, not {wanted.simpleString()}")
        columns.append((F.col(name) if name in found else F.lit(None)).cast(wanted).alias(name))
    return rows.select(*columns)
