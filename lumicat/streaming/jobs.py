"""Streaming indexing, duplicate alerts, scan progress and windowed counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from lumicat import schemas
from lumicat.functions.media import is_media
from lumicat.jobs.snapshots import exists, new_snapshot_folder, publish
from lumicat.operators.catalog import record_paths
from lumicat.operators.objects import index_rows, pick_readable, unreadable_rows
from lumicat.session import cut_lineage
from lumicat.streaming.buckets import BucketedState, TableSpec


def read_listings(spark: SparkSession, source: str, name_glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """``media_objects`` rows from Parquet files arriving in the folder
    ``source`` (those matching ``name_glob`` when given), read as a stream
    with the declared schema."""
    reader = spark.readStream.schema(schemas.MEDIA_OBJECTS)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _epoch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/epoch={batch_id:012d}"


def _run(query_builder, checkpoint: str, state_partitions: int | None = None) -> None:
    """Run a stream over everything available, then stop.

    ``state_partitions`` fixes how many partitions hold the stream's state;
    it is recorded in the checkpoint on the first run, so it is set only
    while the query starts.
    """
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = (query_builder.option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- indexing -----------------------------------------------------------------

# A content's place depends on all its indexed rows and on all rows of the same
# path, so the rows are kept by file (to tell which row counts), by content and by
# path.
_INDEXED = StructType([StructField(name, kind) for name, kind in (
    ("scan_id", LongType()), ("resolved_path", StringType()), ("root_rank", IntegerType()), ("path", StringType()),
    ("size_bytes", LongType()), ("mtime", TimestampNTZType()), ("listed_at", TimestampNTZType()),
    ("checksum", StringType()), ("content_bytes", LongType()), ("captured_at", TimestampNTZType()))])
_WRITE = StructType([StructField("run", IntegerType()), *[_INDEXED[c] for c in (
    "scan_id", "root_rank", "path", "checksum", "captured_at", "resolved_path")]])
INDEX_TABLES = {
    "objects": TableSpec(_INDEXED, ("resolved_path",)),
    "contents": TableSpec(_WRITE, ("checksum",)),
    "places": TableSpec(_WRITE, ("path",)),
    "errors": TableSpec(schemas.ERRORS, ("scan_id", "root_rank", "path")),
}


def merge_listing(state: BucketedState, rows: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of ``index_rows`` into the state. Only buckets that
    hold something new or replaced are rewritten; repeated rows change nothing."""
    rows = cut_lineage(rows.select(*_INDEXED.names))
    readable = rows.filter(F.col("checksum").isNotNull())
    old = state.read("objects", state.touched("objects", readable), batch_id)
    old = old.join(readable.select("scan_id", "resolved_path").distinct(), ["scan_id", "resolved_path"], "left_semi")
    old = cut_lineage(old.select(*_INDEXED.names))
    picked = cut_lineage(pick_readable(old.unionByName(readable)).select(*_INDEXED.names))
    gone, added = cut_lineage(old.exceptAll(picked)), cut_lineage(picked.exceptAll(old))
    failed = unreadable_rows(rows, "checksum")
    known = state.read("errors", state.touched("errors", failed), batch_id)
    failed = cut_lineage(failed.join(known, ["scan_id", "root_rank", "path"], "left_anti"))

    def writes(of: DataFrame) -> DataFrame:
        return of.select(F.lit(1).alias("run"), *_WRITE.names[1:])

    state.replace(batch_id, {
        "objects": state.change(batch_id, "objects", gone, added),
        "contents": state.change(batch_id, "contents", writes(gone), writes(added)),
        "places": state.change(batch_id, "places", writes(gone), writes(added)),
        "errors": state.change(batch_id, "errors", failed.limit(0), failed)})


def indexed_catalog(state: BucketedState, files: DataFrame, file_paths: DataFrame) -> dict[str, DataFrame]:
    """The catalog as it stands: ``files`` and ``file_paths`` from before the
    stream with everything merged since, and the errors."""
    order = F.struct("run", "scan_id", "root_rank", "path", "checksum", "captured_at")
    before = files.select(F.lit(0).alias("run"), F.lit(None).cast("long").alias("scan_id"), F.lit(None).cast("int").alias("root_rank"),
                          F.col("canonical_path").alias("path"), "checksum", F.col("timestamp").alias("captured_at"))
    contents, places = state.read("contents"), state.read("places")
    of_content = contents.unionByName(before, True).groupBy("checksum").agg(F.max(order).alias("last")).select("last.*")
    of_path = places.unionByName(before, True).groupBy("path").agg(F.max(order).alias("last")).select("last.checksum", "path")
    return {"files": of_content.join(of_path, ["checksum", "path"], "left_semi").select(
                "checksum", F.col("captured_at").alias("timestamp"), F.col("path").alias("canonical_path")),
            "file_paths": record_paths(file_paths, contents), "errors": state.read("errors")}


def stream_index_objects(spark: SparkSession, listings: DataFrame, files: DataFrame,
                         file_paths: DataFrame, out: str, buckets: int = 64) -> dict[str, DataFrame]:
    """Index listings as they arrive, into catalog state kept below
    ``out/state``. Each micro-batch costs as much as the buckets it touches; the
    catalog is read as a whole once, when everything available is merged, and
    published below ``out/catalog``. Returns the published tables."""
    state = BucketedState(spark, f"{out}/state", INDEX_TABLES, buckets)
    _run(index_rows(listings).writeStream.foreachBatch(lambda rows, batch_id: merge_listing(state, rows, batch_id)),
         f"{out}/checkpoint")
    return publish(spark, indexed_catalog(state, files, file_paths), new_snapshot_folder(f"{out}/catalog"))


# -- duplicate alerts -----------------------------------------------------------

ALERT_TABLES = {"contents": TableSpec(StructType([
    StructField("checksum", StringType()), StructField("places", LongType()),
    StructField("earliest", ArrayType(StructType([StructField("first_seen", TimestampNTZType()),
                                                  StructField("resolved_path", StringType())])))]), ("checksum",))}


def first_sightings(listings: DataFrame) -> DataFrame:
    """Streaming (checksum, resolved_path, first_seen, is_new): when each content
    was first listed at each place, and whether this micro-batch was the first to
    list it there. State is keyed by place, so one content listed everywhere
    spreads over many keys."""
    rows = listings.filter(is_media(F.col("path")) & F.col("content").isNotNull()).select(
        F.sha2("content", 256).alias("checksum"), "resolved_path", "listed_at",
        F.current_timestamp().alias("batch_time"))
    # All of a micro-batch has one current time, also when it is run again.
    return rows.groupBy("checksum", "resolved_path").agg(
        F.min("listed_at").alias("first_seen"), F.min("batch_time").alias("known_since")).select(
        "checksum", "resolved_path", "first_seen", (F.col("known_since") == F.current_timestamp()).alias("is_new"))


def sighting_summary(sightings: DataFrame) -> DataFrame:
    """Per checksum of one micro-batch, its new places and its two earliest
    sightings. Map tasks pass on counts and two rows per checksum only."""
    rank = F.row_number().over(Window.partitionBy("checksum").orderBy("first_seen", "resolved_path"))
    earliest = sightings.withColumn("rank", rank).filter("rank <= 2").groupBy("checksum").agg(
        F.sort_array(F.collect_list(F.struct("first_seen", "resolved_path"))).alias("earliest"))
    return sightings.groupBy("checksum").agg(F.count_if("is_new").alias("places")).join(earliest, "checksum")


def _earliest_two(one: str, two: str) -> Column:
    """The two earliest of both lists, each place once."""
    both = f"array_sort(concat(coalesce({one}, array()), {two}))"
    return F.expr(f"""slice(filter({both}, (s, i) -> NOT exists(slice({both}, 1, i),
                                                                earlier -> earlier.resolved_path = s.resolved_path)), 1, 2)""")


def stream_duplicate_alerts(spark: SparkSession, listings: DataFrame, out: str,
                            state_partitions: int | None = None, buckets: int = 64) -> DataFrame:
    """Raise alerts as contents reach a second place. A running summary per
    checksum below ``out/state`` is updated by each micro-batch, which also writes
    an alert below ``out/alerts`` for every checksum that it brought to two places.
    Returns every content with two or more places: how many, and when it was first
    seen at its second."""
    state = BucketedState(spark, f"{out}/state", ALERT_TABLES, buckets)

    def per_batch(updates: DataFrame, batch_id: int) -> None:
        new = cut_lineage(sighting_summary(cut_lineage(updates)))
        touched = state.touched("contents", new)
        old = state.read("contents", touched, batch_id)
        both = cut_lineage(old.withColumnsRenamed({"places": "had", "earliest": "known"}).join(new, "checksum", "full").select(
            "checksum", F.coalesce("had", F.lit(0)).alias("had"),
            (F.coalesce("had", F.lit(0)) + F.coalesce("places", F.lit(0))).alias("places"),
            F.when(F.col("earliest").isNull(), F.col("known")).otherwise(_earliest_two("known", "earliest")).alias("earliest")))
        alerts = both.filter("had < 2 AND places >= 2").select("checksum", "places", F.expr("get(earliest, 1).first_seen").alias("first_dup_at"))
        alerts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_epoch_folder(f"{out}/alerts", batch_id))
        state.replace(batch_id, {"contents": (both, touched)})

    _run(first_sightings(listings).writeStream.outputMode("update").foreachBatch(per_batch),
         f"{out}/checkpoint", state_partitions)
    return state.read("contents").filter("places >= 2").select(
        "checksum", "places", F.expr("get(earliest, 1).first_seen").alias("first_dup_at"))


# -- scan progress ----------------------------------------------------------------

def scan_progress(listings: DataFrame) -> DataFrame:
    """Streaming per-root progress: rows, bytes read, unreadable rows and the
    latest listing time."""
    return listings.groupBy("scan_id", "root_rank").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("long").alias("bytes_read"),
        F.count_if(F.col("content").isNull()).cast("long").alias("unreadable"),
        F.max("listed_at").alias("last_listed_at"))


def _latest_per_key(root: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    updates = spark.read.parquet(root)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in updates.columns
                                                             if c not in keys and c != "epoch"]),
                                                  "epoch").alias("r"))
    return latest.select(*keys, "r.*")


def stream_scan_progress(spark: SparkSession, listings: DataFrame, out: str,
                         state_partitions: int | None = None) -> DataFrame:
    """Track each root's progress as listings arrive; every micro-batch logs
    the updated roots, and the result is each root's latest figures."""
    root = f"{out}/updates"

    def per_batch(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(_epoch_folder(root, batch_id))

    _run(scan_progress(listings).writeStream.outputMode("update").foreachBatch(per_batch),
         f"{out}/checkpoint", state_partitions)
    return _latest_per_key(root, spark, ["scan_id", "root_rank"]).select(
        "scan_id", "root_rank", F.col("rows").cast("long"), "bytes_read", "unreadable",
        "last_listed_at")


# -- windowed counts ----------------------------------------------------------------

def window_counts(listings: DataFrame, window: str = "1 hour", lateness: str = "1 hour") -> DataFrame:
    """Streaming listed rows per ``window`` of listing time; rows later than
    ``lateness`` behind the latest listing time seen are dropped once their
    window has closed."""
    # Event time must be a zoned timestamp; naive listing times are UTC.
    timed = listings.withColumn("event_time", F.col("listed_at").cast("timestamp"))
    return (timed.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("objects"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "objects"))


def stream_window_counts(spark: SparkSession, listings: DataFrame, out: str,
                         window: str = "1 hour", lateness: str = "1 hour",
                         state_partitions: int | None = None) -> DataFrame:
    """Hourly counts of listed objects with a watermark; the result is each
    window's latest count."""
    root = f"{out}/updates"

    def per_batch(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(_epoch_folder(root, batch_id))

    _run(window_counts(listings, window, lateness).writeStream.outputMode("update")
         .foreachBatch(per_batch), f"{out}/checkpoint", state_partitions)
    if not exists(spark, root):
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, "
                                         "objects bigint")
    return _latest_per_key(root, spark, ["window_start", "window_end"])
