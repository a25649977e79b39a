"""The batch job: enrich every detection with its location name, rank items, write both.

Steps: read (or, for a missing path, generate) both inputs with their
declared schemas; enrich without adding or losing rows; rank the N most
frequent labels; cross-check both results against a second computation and
abort before writing anything on a difference; write both outputs as
Parquet, replacing the paths, after refusing output paths that overlap an
input or each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline import schemas
from sightline.operators import compare, enrich, ranking
from sightline.schemas import KEY, NAME, ORDER
from sightline.sources.parquet import (
    conform_schema,
    load_or_generate,
    parquet_overwrite,
    paths_overlap,
    scratch_dir,
    stage,
)
from sightline.sources.tables import table_path


ITEM = "item_name"


class CrossCheckError(AssertionError):
    """Two computations of the same result disagree."""


def _load(spark: SparkSession, path: str, schema, seed: int) -> DataFrame:
    """The stored table at `path`, or generated rows staged once as Parquet.

    Generated rows are hashed per row; every pass of the job (measure, check,
    write) would hash them again, so they are written once to a fresh folder
    under the shared checkpoint directory and scanned from there.
    """
    df = load_or_generate(spark, path, schema, seed)
    return df if df.inputFiles() else stage(df)


def cross_check(facts: DataFrame, lookup: DataFrame, enriched: DataFrame, top: DataFrame, n: int) -> None:
    """Raise `CrossCheckError` unless a second computation gives the same names, row counts and top items.

    The enriched rows are counted by id, name and label in one pass.  Their
    counts by id and name must be those of the plain facts, named by a lookup
    that a window reduces; the label counts, numbered one by one, must start
    with `top`.
    """
    counted = stage(enriched.groupBy(KEY, NAME, ITEM).agg(F.count(F.lit(1)).alias("n")))
    newest = Window.partitionBy(KEY).orderBy(F.col(ORDER).desc())
    names = lookup.withColumn("__age", F.row_number().over(newest)).where("__age = 1").select(KEY, NAME)
    expected = facts.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).join(names, KEY, "left").select(KEY, NAME, "n")
    if not compare.reconcile(expected, counted.groupBy(KEY, NAME).agg(F.sum("n").alias("n"))).isEmpty():
        raise CrossCheckError("the enriched rows do not have the names or numbers that the inputs give")
    positions = ranking.with_position(counted.groupBy(ITEM).agg(F.sum("n").alias("count")))
    if not compare.reconcile(top, positions.where(F.col("position") < n).drop("position")).isEmpty():
        raise CrossCheckError("the top items are not the first of all numbered items")


def enrich_and_rank(
    spark: SparkSession,
    locations_path: str,
    detections_path: str,
    enriched_path: str,
    top_items_path: str,
    n: int = 3,
    seed: int = 42,
    check: bool = True,
) -> DataFrame:
    """Run the whole job and return the top-items table read back from `top_items_path`.

    With `check`, `cross_check` runs before anything is written.
    """
    n = ranking.check_n(n)
    outputs = [enriched_path, top_items_path]
    if paths_overlap(enriched_path, top_items_path):
        raise ValueError(f"output paths {enriched_path} and {top_items_path} overlap")
    for out in outputs:
        for src in (locations_path, detections_path):
            if paths_overlap(out, src):
                raise ValueError(f"output path {out} overlaps input {src}")

    lookup = conform_schema(_load(spark, locations_path, schemas.LOCATIONS_WITH_SEQ, seed), schemas.LOCATIONS_WITH_SEQ)
    facts = conform_schema(_load(spark, detections_path, schemas.DETECTIONS, seed), schemas.DETECTIONS)

    enriched = enrich.enrich(facts, lookup)
    top = ranking.top_items(facts, n)
    if check:
        cross_check(facts, lookup, enriched, top, n)

    parquet_overwrite(enriched, enriched_path, [locations_path, detections_path])
    parquet_overwrite(top, top_items_path, [locations_path, detections_path, enriched_path])
    return spark.read.parquet(top_items_path)


def enrich_and_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """The job over a dataset folder, writing into a fresh folder under the checkpoint directory."""
    out = scratch_dir(spark)
    return enrich_and_rank(
        spark,
        table_path(root, "locations"),
        table_path(root, "detections"),
        f"{out}/enriched",
        f"{out}/top_items",
        n=3,
    )


ENRICH_AND_RANK_JOB_SQL = """
SELECT item_name, count(*) AS count FROM detections GROUP BY item_name
ORDER BY count DESC, item_name LIMIT 3
"""


def main(argv: list[str] | None = None) -> None:
    """Command line: `python -m sightline.plans.job [N] [locations] [detections] [enriched] [top_items]`.

    Arguments are positional and optional, in that order; paths default to
    Parquet folders in the working directory.  The session comes from
    `SparkSession.builder.getOrCreate()`, so `spark-submit` settings apply.
    """
    import argparse

    p = argparse.ArgumentParser(prog="python -m sightline.plans.job", description=__doc__.splitlines()[0])
    p.add_argument("n", nargs="?", type=int, default=3, help="number of top items (default 3)")
    p.add_argument("locations", nargs="?", default="locations.parquet")
    p.add_argument("detections", nargs="?", default="detections.parquet")
    p.add_argument("enriched", nargs="?", default="enriched.parquet")
    p.add_argument("top_items", nargs="?", default="top_items.parquet")
    p.add_argument("--seed", type=int, default=42, help="seed for generated inputs (default 42)")
    p.add_argument("--no-check", action="store_true", help="write without comparing with a second computation")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("enrich-and-rank").getOrCreate()
    top = enrich_and_rank(
        spark, args.locations, args.detections, args.enriched, args.top_items, args.n, args.seed, not args.no_check
    )
    for row in top.orderBy(top["count"].desc(), top["item_name"]).collect():
        print(f"{row['item_name']}\t{row['count']}")


if __name__ == "__main__":
    main()
