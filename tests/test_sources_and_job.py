"""Parquet sources, schema conformance, generators and the end-to-end batch job."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sightline import schemas
from sightline.operators import ranking
from sightline.plans import job, storage
from sightline.plans.job import enrich_and_rank
from sightline.sources import generate
from sightline.sources.parquet import conform_schema, load_or_generate, parquet_overwrite, parquet_scan, scratch_dir
from tests.conftest import sorted_rows


def test_conform_schema_casts_and_orders(spark):
    df = spark.createDataFrame(
        [(1, "a", 2, 3, 4, "extra")],
        "detection_oid long, item_name string, video_camera_oid long, geographical_location_oid int, timestamp_detected long, x string",
    )
    out = conform_schema(df, schemas.DETECTIONS)
    assert out.schema.simpleString() == schemas.DETECTIONS.simpleString()
    assert tuple(out.first()) == (3, 2, 1, "a", 4)


def test_conform_schema_fails_on_misfits(spark):
    with pytest.raises(ValueError):
        conform_schema(spark.createDataFrame([(1,)], "item_name string"), schemas.DETECTIONS)
    too_big = spark.createDataFrame(
        [(1, 2**40, 1, "a", 1)],
        "geographical_location_oid long, video_camera_oid long, detection_oid int, item_name string, timestamp_detected int",
    )
    with pytest.raises(PySparkException):
        conform_schema(too_big, schemas.DETECTIONS).count()
    null_label = spark.createDataFrame(
        [(1, 1, 1, None, 1)],
        "geographical_location_oid long, video_camera_oid int, detection_oid int, item_name string, timestamp_detected int",
    )
    with pytest.raises(PySparkException):
        conform_schema(null_label, schemas.DETECTIONS).select("detection_oid").collect()


def test_generators_ignore_partitioning(spark):
    a = generate.generate_detections(spark, 5000, 42, partitions=1)
    b = generate.generate_detections(spark, 5000, 42, partitions=13)
    c = generate.generate_detections(spark, 5000, 43)
    assert sorted_rows(a.collect()) == sorted_rows(b.collect())
    assert sorted_rows(a.collect()) != sorted_rows(c.collect())
    keys = a.agg(F.min("geographical_location_oid"), F.max("geographical_location_oid")).first()
    assert -89 <= keys[0] and keys[1] <= 109
    locs = generate.generate_locations(spark, 1000, 42)
    assert locs.count() == 1000 and locs.select("seq").distinct().count() == 1000
    assert set(r[0] for r in locs.select("geographical_location").distinct().collect()) <= set(generate.STREET_NAMES)


def test_load_or_generate(spark, tmp_path):
    missing = str(tmp_path / "missing")
    generated = load_or_generate(spark, missing, schemas.LOCATIONS_WITH_SEQ, 42, 100)
    assert generated.count() == 100
    stored = str(tmp_path / "stored")
    spark.createDataFrame([(1, "x", 1), (1, "x", 1)], schemas.LOCATIONS_WITH_SEQ).write.parquet(stored)
    assert load_or_generate(spark, stored, schemas.LOCATIONS_WITH_SEQ).count() == 2
    with pytest.raises(ValueError):
        load_or_generate(spark, stored, schemas.TOP_ITEMS)
    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(PySparkException):
        load_or_generate(spark, str(empty), schemas.LOCATIONS_WITH_SEQ).count()


def test_overwrite_refuses_overlapping_paths(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.range(3).write.parquet(src)
    df = parquet_scan(spark, src)
    with pytest.raises(ValueError):
        parquet_overwrite(df, src)
    with pytest.raises(ValueError):
        parquet_overwrite(df, str(tmp_path))
    out = str(tmp_path / "out")
    parquet_overwrite(df, out)
    parquet_overwrite(df.where("id > 0"), out)
    assert parquet_scan(spark, out).count() == 2


def test_overwrite_knows_a_path_in_any_form(spark, tmp_path):
    src = str(tmp_path / "with space" / "in%20put")
    spark.range(3).write.parquet(src)
    df = parquet_scan(spark, src)
    for same in (src, f"file:{src}", f"file://{src}", f"{src}/../in%20put", str(tmp_path / "with space")):
        with pytest.raises(ValueError):
            parquet_overwrite(df, same)
        with pytest.raises(ValueError):
            parquet_overwrite(spark.range(1), same, [src])
    assert parquet_scan(spark, src).count() == 3


@pytest.mark.parametrize("fault", ["name", "count"])
def test_job_stops_before_writing_when_results_differ(spark, tmp_path, monkeypatch, fault):
    locations, detections = str(tmp_path / "locations"), str(tmp_path / "detections")
    spark.createDataFrame([(1, "Quay", 1), (2, "Hill", 2)], schemas.LOCATIONS_WITH_SEQ).write.parquet(locations)
    spark.createDataFrame([(1, 1, 1, "a", 1), (2, 1, 2, "b", 2), (3, 1, 3, "b", 3)], schemas.DETECTIONS).write.parquet(detections)
    if fault == "name":
        right = job.enrich.enrich
        wrong = lambda facts, lookup: right(facts, lookup).replace("Hill", "Hall", "geographical_location")
        monkeypatch.setattr(job.enrich, "enrich", wrong)
    else:
        right = job.ranking.top_items
        monkeypatch.setattr(job.ranking, "top_items", lambda df, n: right(df, n).withColumn("count", F.col("count") + 1))
    outputs = [tmp_path / "enriched", tmp_path / "top"]
    with pytest.raises(job.CrossCheckError):
        enrich_and_rank(spark, locations, detections, *map(str, outputs))
    assert not any(o.exists() for o in outputs)
    monkeypatch.undo()
    assert sorted_rows(enrich_and_rank(spark, locations, detections, *map(str, outputs)).collect()) == [("a", 1), ("b", 2)]


def test_partitioned_write_replaces_only_the_dates_it_has(spark, tmp_path):
    out = str(tmp_path / "by_date")
    rows = spark.sql("SELECT id, date'2024-01-01' + CAST(id % 3 AS INT) AS detection_date FROM range(30)")
    storage.write_partitioned_by_date(rows, out)
    storage.write_partitioned_by_date(rows.where("id = 2"), out)
    assert spark.read.parquet(out).count() == 21


def test_scratch_folder_needs_the_shared_folder(spark):
    class Unset:
        conf = type("conf", (), {"get": staticmethod(lambda name, default: default)})
        sparkContext = type("context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(Unset)


def test_job_generates_missing_inputs_and_writes_both_outputs(spark, tmp_path):
    out = enrich_and_rank(
        spark,
        str(tmp_path / "no_locations"),
        str(tmp_path / "no_detections"),
        str(tmp_path / "enriched"),
        str(tmp_path / "top"),
        n=3,
    )
    facts = generate.generate_detections(spark, 1_000_000, 42)
    expected = ranking.top_items(facts, 3).collect()
    assert [tuple(r) for r in out.orderBy(F.col("count").desc(), "item_name").collect()] == [tuple(r) for r in expected]
    assert spark.read.parquet(str(tmp_path / "enriched")).count() == 1_000_000


def test_job_refuses_output_inside_input(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    with pytest.raises(ValueError):
        enrich_and_rank(
            spark,
            f"{folder}/locations.parquet",
            f"{folder}/detections.parquet",
            f"{folder}/detections.parquet/enriched",
            "/nonexistent-top",
        )
