"""Session helpers: a local session for development and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by the
cluster's ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a private folder, which is what tests and laptops need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "contractlens") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh private folder; a cluster
    session without one is a configuration error, because a machine-local
    folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="contractlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the work root for one intermediate table."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back (fixes its rows)."""
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partitions twice
    (for example, counting a partition before numbering its rows).
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table of a folder of tables, with an explicit schema if one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give a Python-heavy stage at least one partition per core.

    Small inputs are often read as a few row groups; a round-robin repartition
    then lets every core run the Python work. Inputs that already have enough
    partitions (any large table) are returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs with Python UDFs pickle functions by module name. On a
    cluster where the package is not installed on the executors, a zip of it is
    added with ``addPyFile``, Spark's standard way to ship Python code.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import zipfile
    from pathlib import Path

    package = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in package.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path("contractlens") / path.relative_to(package))
    # Written to the shared work folder, so every executor can fetch it.
    target = f"{work_path(spark, 'pyfiles')}/contractlens.zip"
    jvm = sc._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(target)
    out = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).create(hadoop_path, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
