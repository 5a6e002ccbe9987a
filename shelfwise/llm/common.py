"""Pieces shared by the text operators: work folders, stored tables, text bytes."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of ``folder`` through Spark."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name in the shared checkpoint storage, used by nobody else."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    Later steps then neither repeat the work behind it nor depend on executors
    that may be lost meanwhile.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, null as empty: Python tasks then skip decoding."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` whose workers can import this package from the driver's folder.

    Clusters that install the package on every machine are not affected.
    """
    package_root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", package_root)
    return df.mapInArrow(function, schema)


def held_out(id_column: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """True for rows kept out of training: crc32 of the id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))
