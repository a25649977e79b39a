"""Stored tables by date, of which a change rewrites only some dates.

Every write makes a new version folder with the dates that it concerns.  A date is
read from the newest finished version that has it, so readers see a change whole or
not at all, a write that was cut off leaves no trace, and files of other dates stay as
they are.  Older versions of a date remain on disk until someone removes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline.sources.merged import finished_folders

# Spark's folder name for rows whose partition column is NULL.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatedTable:
    """A table at `path` whose rows have the columns of `schema`, one of them the date `column`."""

    path: str
    schema: StructType
    column: str = "detection_date"

    def _folders(self, spark: SparkSession) -> dict[str, str]:
        """The folder that holds each date, by folder name."""
        versions = finished_folders(spark, self.path, "version=")
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version=*/{self.column}=*")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        numbered = [(int(f.getPath().getParent().getName().removeprefix("version=")), f.getPath()) for f in found]
        return {p.getName(): p.toString() for n, p in sorted(numbered, key=lambda x: x[0]) if n in versions}

    def read(self, spark: SparkSession, dates: list | None = None) -> DataFrame:
        """All rows, or those of some dates."""
        folders = self._folders(spark)
        if dates is not None:
            names = [f"{self.column}={NO_DATE if d is None else d}" for d in dates]
            folders = {name: folders[name] for name in names if name in folders}
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders.values())
        return rows.select(*self.schema.names)

    def replace(self, rows: DataFrame, files: Column | None = None, gathered: bool = False) -> None:
        """Replace all dates that occur in `rows`.

        Rows are gathered by date first, so a task writes few files.  `files` says
        over how many files a row's date is spread; by default Spark splits dates
        with many rows as it sees fit.  `gathered` rows are written as they lie, since
        each task has few dates already, as after reading this table.
        """
        version = max(finished_folders(rows.sparkSession, self.path, "version="), default=-1) + 1
        names = self.schema.names
        if gathered:
            by_date = rows.select(*names)
        elif files is None:
            by_date = rows.select(*names).hint("rebalance", self.column)
        else:
            file = F.pmod(F.xxhash64(*names), files)
            by_date = rows.select(*names, file.alias("__file")).repartition(self.column, "__file").drop("__file")
        by_date.write.mode("overwrite").partitionBy(self.column).parquet(f"{self.path}/version={version}")
