"""Locating the tables of a dataset folder and reading them as batches or streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sightline.sources.parquet import parquet_scan


def table_path(root: str, name: str) -> str:
    """Path of table `name` in a dataset folder: `<root>/<name>.parquet` (file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table `name` of the dataset folder `root` (conformed to `schema` when given)."""
    return parquet_scan(spark, table_path(root, name), schema)


def read_stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files at `path` with a declared schema.

    A folder is streamed as new files land in it.  A single file is streamed
    through its parent folder with a file-name filter, since a file stream
    source needs a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    target = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(target.split("://")[-1]):
        parent, _, name = target.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
