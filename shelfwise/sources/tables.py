"""Reading raw inputs and reading/writing/publishing tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.schemas import RAW_SCHEMAS


# CSV settings for reading and writing: keep surrounding white space (it is
# data until cleaning removes it) and write zone-less timestamps in full.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


@dataclass(frozen=True)
class RawTables:
    products: DataFrame
    customers: DataFrame
    order_lines: DataFrame


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def read_raw_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input with its declared schema (Parquet or headed CSV)."""
    schema = RAW_SCHEMAS[name]
    reader = spark.read.schema(schema)
    path = table_path(folder, name, fmt)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.parquet(path)


def read_raw(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawTables:
    """Read the three raw inputs (products, customers, order lines) from a folder."""
    return RawTables(
        products=read_raw_table(spark, folder, "raw_products", fmt),
        customers=read_raw_table(spark, folder, "raw_customers", fmt),
        order_lines=read_raw_table(spark, folder, "raw_order_lines", fmt),
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a written Parquet table."""
    return spark.read.parquet(path)


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    formats: tuple[str, ...] = ("parquet", "csv"),
    partition_by: list[str] | None = None,
    csv_compression: str = "none",
) -> dict[str, str]:
    """Overwrite a table in every requested format; return the written paths.

    The table is computed once: formats after a Parquet copy are written from that copy.
    ``csv_compression`` ("gzip") keeps the CSV copy of a large table small; readers unpack it.
    """
    paths = {}
    for fmt in sorted(formats, key=lambda fmt: fmt != "parquet"):
        path = table_path(folder, name, fmt)
        writer = df.write.mode("overwrite")
        if partition_by and fmt == "parquet":
            writer = writer.partitionBy(*partition_by)
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(path, compression=csv_compression)
        elif fmt == "json":
            writer.json(path)
        else:
            writer.parquet(path)
            df = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
        paths[fmt] = path
    return paths


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever storage the path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def read_texts(spark: SparkSession, folder: str, suffix: str) -> dict[str, str]:
    """Small text files of a folder by name without ``suffix``, in order; read by the driver, from any storage."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    texts = {}
    for found in sorted(status.getPath().toString() for status in files.listStatus(path)):
        if found.endswith(suffix):
            stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(found))
            try:
                texts[os.path.basename(found).removesuffix(suffix)] = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
    return texts


def new_version() -> str:
    """Folder name of a new version of a set of tables; later names sort higher."""
    return f"v-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def publish_version(spark: SparkSession, folder: str, version: str) -> None:
    """Make a completely written version below ``folder`` the current one, for every session.

    One row is added to a log, so readers find either all old tables or all new
    ones. Earlier versions stay until their owner deletes them.
    """
    row = spark.createDataFrame([(version,)], "version string")
    row.coalesce(1).write.mode("append").parquet(os.path.join(folder, "published"))


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the version last published below ``folder``; None before the first."""
    log = os.path.join(folder, "published")
    if not path_exists(spark, log):
        return None
    version = spark.read.schema("version string").parquet(log).agg(F.max("version")).first()[0]
    return version and os.path.join(folder, version)
