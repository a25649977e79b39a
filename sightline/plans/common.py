"""Readers for the tables of a dataset folder, shared by the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.sources.tables import read_table


def detections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detections")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")


def location_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "location_changes")


def camera_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "camera_messages")


def detection_uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detection_uploads")
