"""Where jobs write their tables.

The root is `spark.promolens.output.dir` when set, else the session's warehouse
folder (`spark.sql.warehouse.dir`), which on a cluster is shared storage.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.promolens.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), "promolens", *parts])


def source_tag(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{base}-{hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:8]}"
