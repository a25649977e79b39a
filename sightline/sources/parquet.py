"""Parquet scan and overwrite, schema conformance and the load-or-generate source."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline import schemas
from sightline.sources.generate import generate_detections, generate_locations


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder with its stored schema; every file is one table.

    Missing paths, empty folders and unreadable files are errors (the reader is
    told not to skip corrupt or vanished files whatever the session says).
    With `schema`, the rows are conformed to it (see `conform_schema`).
    """
    df = (
        spark.read.option("ignoreCorruptFiles", "false")
        .option("ignoreMissingFiles", "false")
        .parquet(path)
    )
    return conform_schema(df, schema) if schema is not None else df


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Give rows exactly the declared columns, in order and type, failing on misfits.

    A missing declared column raises `ValueError` at once.  A value that its
    declared type cannot hold unchanged, or a NULL in a required column, makes
    the job fail with an error naming the column.  The check is a filter over
    every declared column, so no later projection or count can prune it away.
    Undeclared stored columns are dropped.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing declared column(s): {', '.join(missing)}")
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    converted = []
    for field in schema.fields:
        c = F.col(field.name)
        if stored[field.name] == field.dataType:
            fitted = c
            fits = F.lit(True)
        else:
            fitted = c.try_cast(field.dataType)
            fits = fitted.isNotNull() & (fitted.cast(stored[field.name]) == c)
        if not field.nullable:
            problems.append((c.isNull(), f"NULL in required column {field.name}"))
        problems.append(
            (c.isNotNull() & ~fits, f"value in column {field.name} does not fit {field.dataType.simpleString()}")
        )
        converted.append(fitted.alias(field.name))
    check = F.lit(True)
    for cond, message in reversed(problems):
        check = F.when(cond, F.raise_error(F.lit(message)).cast("boolean")).otherwise(check)
    return df.where(check).select(*converted)


def _qualified(path: str) -> str:
    """`path` with scheme and host, as the file system that it names sees it."""
    spark = SparkSession.active()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def paths_overlap(a: str, b: str) -> bool:
    """True when two paths, with or without scheme, are equal or one lies inside the other."""
    x, y = _qualified(a).rstrip("/") + "/", _qualified(b).rstrip("/") + "/"
    return x.startswith(y) or y.startswith(x)


def refuse_overlap(df: DataFrame, path: str, inputs: list[str] | None = None) -> None:
    """Raise `ValueError` when writing `df` to `path` could destroy `inputs` or a file that `df` reads."""
    # Spark lists a table's files as URLs.
    for source in [*(inputs or []), *map(unquote, df.inputFiles())]:
        if paths_overlap(path, source):
            raise ValueError(f"output path {path} overlaps input {source}")


def parquet_overwrite(df: DataFrame, path: str, inputs: list[str] | None = None) -> None:
    """Write `df` as Parquet at `path`, replacing what is there.

    The write is refused before anything is deleted when `path` equals,
    contains or lies inside one of `inputs` or one of the files `df` reads.
    """
    refuse_overlap(df, path, inputs)
    df.write.mode("overwrite").parquet(path)


def scratch_dir(spark: SparkSession) -> str:
    """A fresh folder name under `spark.checkpoint.dir`, the folder that every executor can reach."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
    return f"{base.rstrip('/')}/sightline-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Write `df` to the session's shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs one read and not the whole lineage.
    """
    path = scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def load_or_generate(
    spark: SparkSession, path: str, schema: StructType, seed: int = 42, n: int | None = None
) -> DataFrame:
    """Read the table at `path` if it exists, else generate seeded rows of that schema.

    Supported schemas are the detections and the locations schemas (with or
    without the `seq` order column); anything else raises `ValueError` even
    when the path exists.  Only a missing path falls back to generation;
    corrupt files, empty folders and other read errors propagate.
    """
    if _same_columns(schema, schemas.DETECTIONS):
        def make():
            return generate_detections(spark, 1_000_000 if n is None else n, seed)
    elif _same_columns(schema, schemas.LOCATIONS) or _same_columns(schema, schemas.LOCATIONS_WITH_SEQ):
        def make():
            return generate_locations(spark, 1_000 if n is None else n, seed)
    else:
        raise ValueError(f"no generator for schema {schema.simpleString()}")
    try:
        return parquet_scan(spark, path)
    except AnalysisException as e:
        if (e.getCondition() or "") == "PATH_NOT_FOUND":
            return make()
        raise
