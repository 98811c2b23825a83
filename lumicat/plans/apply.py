"""Apply a plan to the store table and to the catalog's link flags.

The new store is the old one minus every replaced path plus one new row per
written path, so applying is two joins and a union, whatever the plan's
size. A content whose move has no stored file at its source applies none of
its rows, which makes applying a plan twice the same as applying it once.
A source counts only while it holds the content's own bytes, and a link never
takes the place of another content's file, so no content is lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from lumicat.operators.layout import free_destinations
from lumicat.operators.store import STORE_COLUMNS
from lumicat.session import cut_lineage

WRITING_ACTIONS = ("move", "link", "relink", "copy")


def apply_plan(store: DataFrame, plan: DataFrame, link_mtime: dt.datetime,
               link_source: bool = False) -> DataFrame:
    """What is at each path after the plan: ``move`` and ``copy`` write a file
    with the source's checksum, size and mtime (``move`` also removes the
    source), ``link`` and ``relink`` write a link to ``src`` stamped
    ``link_mtime``. When several rows write one path, a file wins over a link,
    then the greatest ``seq``. A link is left out where a file of another content
    stands and stays. With ``link_source`` a move also leaves a link at
    its source pointing to the new place."""
    files = store.filter(F.col("kind") == "file").select(
        F.col("path").alias("src"), F.col("checksum").alias("src_checksum"),
        F.col("size_bytes").alias("src_size"), F.col("mtime").alias("src_mtime"),
        F.lit(True).alias("src_is_file"))
    writing = plan.filter(F.col("action").isin(*WRITING_ACTIONS))
    # Only moves and copies need their source's row; links (often thousands
    # pointing at one canonical copy) skip the join on ``src``.
    copying = cut_lineage(writing.filter(F.col("action").isin("move", "copy")).join(files, "src", "left").withColumn(
        "src_is_file", F.when(F.col("src_checksum") == F.col("checksum"), F.col("src_is_file"))))
    linking = writing.filter(F.col("action").isin("link", "relink")).select(
        *writing.columns, F.lit(None).cast("string").alias("src_checksum"),
        F.lit(None).cast("long").alias("src_size"),
        F.lit(None).cast("timestamp_ntz").alias("src_mtime"), F.lit(None).cast("boolean").alias("src_is_file"))
    acts = copying.unionByName(linking)
    blocked = copying.filter((F.col("action") == "move") & F.col("src_is_file").isNull()) \
        .select("checksum").distinct()
    acts = acts.join(blocked, "checksum", "left_anti") \
        .filter(~(F.col("action").isin("move", "copy") & F.col("src_is_file").isNull()))
    leaving = acts.filter(F.col("action") == "move").select(
        F.col("src").alias("dst"), F.lit(True).alias("leaves")).distinct()
    standing = files.select(F.col("src").alias("dst"), F.col("src_checksum").alias("held"),
                            F.lit(True).alias("stands"))
    is_link = F.col("action").isin("link", "relink")
    replaceable = (F.col("stands").isNull() | F.col("held").eqNullSafe(F.col("checksum"))
                   | F.col("leaves").isNotNull())
    # Stored because the new and the removed rows both come from it.
    acts = cut_lineage(acts.filter(~is_link).unionByName(
        acts.filter(is_link).join(standing, "dst", "left").join(leaving, "dst", "left")
        .filter(replaceable).select(*acts.columns)))
    if link_source:
        back = acts.filter(F.col("action") == "move").select(
            "checksum", (F.col("seq") - 1).alias("seq"), F.lit("link").alias("action"),
            F.col("dst").alias("src"), F.col("src").alias("dst"), "reason",
            *[F.lit(None).cast(t).alias(c) for c, t in (("src_checksum", "string"),
                                                        ("src_size", "long"),
                                                        ("src_mtime", "timestamp_ntz"),
                                                        ("src_is_file", "boolean"))])
        acts = acts.unionByName(back.select(*acts.columns))
    is_file = F.col("action").isin("move", "copy")
    written = acts.select(
        F.col("dst").alias("path"),
        F.struct(
            F.when(is_file, "file").otherwise("link").alias("kind"),
            F.when(~is_file, F.col("src")).alias("link_target"),
            F.when(is_file, F.col("src_checksum")).alias("checksum"),
            F.when(is_file, F.col("src_size"))
             .otherwise(F.octet_length(F.col("src")).cast("long")).alias("size_bytes"),
            F.when(is_file, F.col("src_mtime"))
             .otherwise(F.lit(link_mtime).cast("timestamp_ntz")).alias("mtime")).alias("row"),
        F.struct(is_file.alias("is_file"), "seq", "checksum").alias("order"))
    last = written.groupBy("path").agg(F.max_by("row", "order").alias("row"))
    new_rows = last.select("path", *[F.col("row." + c).alias(c) for c in STORE_COLUMNS[1:]])
    moved_away = acts.filter(F.col("action") == "move").select(F.col("src").alias("path"))
    removed = moved_away.unionByName(last.select("path"))
    kept = store.join(removed, "path", "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(new_rows)


def set_aside(store: DataFrame, plan: DataFrame) -> DataFrame:
    """``store`` with room made for the plan's moves: a file of other or unknown
    bytes that stands where a file is moved to, and does not move away itself, gets
    a free name beside it, and links to it follow."""
    moves = plan.filter("action = 'move'")
    incoming = moves.select(F.col("dst").alias("path"), F.col("checksum").alias("incoming"))
    displaced = store.filter("kind = 'file'").join(incoming, "path").filter(
        ~F.col("checksum").eqNullSafe(F.col("incoming"))).join(moves.select(F.col("src").alias("path")), "path", "left_anti")
    wanted = cut_lineage(displaced.select(F.sha2("path", 256).alias("checksum"), F.col("path").alias("wanted")).distinct())
    taken = store.select("path").unionByName(plan.select(F.col("dst").alias("path")))
    renamed = cut_lineage(free_destinations(wanted, taken).join(wanted, "checksum").select(
        F.col("wanted").alias("old"), F.col("dst").alias("new")))
    if renamed.isEmpty():
        return store
    targets = renamed.withColumnsRenamed({"old": "link_target", "new": "new_target"})
    return (store.join(renamed.withColumnRenamed("old", "path"), "path", "left").join(targets, "link_target", "left")
            .withColumns({"path": F.coalesce("new", "path"), "link_target": F.coalesce("new_target", "link_target")})
            .select(*STORE_COLUMNS))


def flags_after(file_paths: DataFrame, plan: DataFrame) -> DataFrame:
    """The catalog's paths with link flags as the plan leaves them: true where
    it links or relinks a path, false where it keeps, moves into or copies
    to it, unchanged elsewhere (the last row of a path decides)."""
    flag = (F.when(F.col("action").isin("link", "relink"), True)
            .when(F.col("action").isin("keep", "move", "copy"), False))
    updates = (plan.filter(flag.isNotNull())
               .select("checksum", F.col("dst").alias("path"),
                       F.struct("seq", flag.alias("flag")).alias("u"))
               .groupBy("checksum", "path").agg(F.max("u").alias("u")))
    return (file_paths.join(updates, ["checksum", "path"], "left")
            .select("checksum", "path", F.coalesce("u.flag", "is_symlink").alias("is_symlink")))
