"""Versioned Parquet tables: each write is a new version folder, readers open
the newest one that Spark's committer marked complete with ``_SUCCESS``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contractlens.sources.collection import complete_versions, open_version, publish_collection


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``."""
    return publish_collection(df, root, name, columns=None)


def open_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest complete version of ``name``, or None when there is none."""
    versions = complete_versions(spark, root, name)
    return open_version(spark, versions[-1]) if versions else None
