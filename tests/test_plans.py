"""Organize, deduplicate and revert on a small library, and the laws
every plan keeps."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lumicat.jobs import library
from lumicat.jobs.library import LayoutSettings, LibraryState
from lumicat.operators.catalog import catalog_summary, duplicate_groups
from lumicat.operators.layout import resolve_destinations
from lumicat.operators.store import store_from_listing, storage_statistics, follow_links
from lumicat.plans.checks import plan_idempotence_check, plan_safety_check, round_trip_findings
from tests.library_fixture import TARGET, tree_objects

SETTINGS = LayoutSettings(target_root=TARGET, as_of=dt.date(2026, 1, 10))


def prefs(spark, *dirs):
    return spark.createDataFrame([(i + 1, d) for i, d in enumerate(dirs)], "rank int, dir string")


def actions(plan):
    return Counter(r.action for r in plan.collect())


def test_listing_with_exif_columns_skips_parsing(spark):
    from lumicat.operators.objects import annotate_objects
    objects = tree_objects(spark).withColumn("exif_original", F.lit("2020:01:02 03:04:05")) \
        .withColumn("exif_datetime", F.lit(None).cast("string"))
    got = {r.captured_at for r in annotate_objects(objects).collect()}
    assert got == {dt.datetime(2020, 1, 2, 3, 4, 5)}
