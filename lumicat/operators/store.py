"""The store: what is at each path now, and link chains through it.

``build_store`` joins the storage inventory with the checksums of the bytes
last listed at each path. ``follow_links`` resolves every link to the end
of its chain by pointer doubling: each round joins the unresolved links
with the table of chains so far, doubling the hops each one covers, so
chains of any length resolve in O(log n) rounds of joins instead of one
round per hop. Chains still open after covering more hops than there are
links are loops.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from lumicat.operators.objects import annotate_objects, filter_media
from lumicat.session import cut_lineage, stored

STORE_COLUMNS = ["path", "kind", "link_target", "checksum", "size_bytes", "mtime"]
OPEN_LINKS_A_PARTITION = 250_000


def dedupe_store_entries(store_entries: DataFrame) -> DataFrame:
    """One inventory row per path: the one with the greatest mtime."""
    picked = store_entries.groupBy("path").agg(
        F.max_by(F.struct("kind", "link_target", "size_bytes", "mtime"), "mtime").alias("e"))
    return picked.select("path", "e.kind", "e.link_target", "e.size_bytes", "e.mtime")


def latest_checksums(objects: DataFrame) -> DataFrame:
    """Per resolved path, the checksum of its readable row with the greatest
    ``(scan_id, listed_at)``. Bytes are hashed in the scan stage and only the
    digests are shuffled."""
    hashed = objects.filter(F.col("content").isNotNull()).select(
        "resolved_path", "scan_id", "listed_at",
        F.sha2(F.col("content"), 256).alias("checksum"))
    return hashed.groupBy("resolved_path").agg(
        F.max_by("checksum", F.struct("scan_id", "listed_at")).alias("checksum"))


def build_store(store_entries: DataFrame, objects: DataFrame) -> DataFrame:
    """What is at each inventoried path, with the checksum of each file's
    bytes where a scan read them; links and unread files get null."""
    entries = dedupe_store_entries(store_entries)
    sums = latest_checksums(objects).withColumnRenamed("resolved_path", "path")
    joined = entries.join(sums, "path", "left")
    return joined.select(
        "path", "kind", "link_target",
        F.when(F.col("kind") == "file", F.col("checksum")).alias("checksum"),
        "size_bytes", "mtime")


def store_from_listing(objects: DataFrame) -> DataFrame:
    """A store built from the latest listing of each path alone: a file row
    per resolved path and a link row wherever a listed path differs from
    its resolved path and is not itself a resolved path."""
    hashed = annotate_objects(filter_media(objects), with_dates=False)
    # From here on there are no bytes, and a path has at most a few rows.
    places = hashed.groupBy("path", "scan_id", "resolved_path").agg(F.max(F.struct(
        "listed_at", "checksum", F.col("content_bytes").alias("size_bytes"), "mtime")).alias("r"))
    rows = (places.withColumn("latest", F.max("scan_id").over(Window.partitionBy("path")))
            .filter("scan_id = latest").select("path", "resolved_path", "r.*"))
    files = rows.groupBy(F.col("resolved_path").alias("path")).agg(
        F.max_by(F.struct("checksum", "size_bytes", "mtime"), "listed_at").alias("f"))
    files = files.select("path", F.lit("file").alias("kind"),
                         F.lit(None).cast("string").alias("link_target"),
                         "f.checksum", "f.size_bytes", "f.mtime")
    links = (rows.filter(F.col("path") != F.col("resolved_path"))
             .groupBy("path").agg(F.max_by("resolved_path", "listed_at").alias("link_target"))
             .join(files.select("path"), "path", "left_anti")
             .select("path", F.lit("link").alias("kind"), "link_target",
                     F.lit(None).cast("string").alias("checksum"),
                     F.lit(None).cast("long").alias("size_bytes"),
                     F.lit(None).cast("timestamp_ntz").alias("mtime")))
    return files.unionByName(links)


def _rounds_for(n: int) -> int:
    return max(1, math.ceil(math.log2(max(n, 1))) + 1)


def _count_open(open_: DataFrame) -> tuple[int, int]:
    """How many links are open, and at how many places they have arrived."""
    return tuple(open_.agg(F.count(F.lit(1)), F.count_distinct("cur")).first())


def _walk(links: DataFrame, kinds: DataFrame) -> DataFrame:
    """Pointer-double every link to the end of its chain.

    ``links``: (path, link_target); ``kinds``: (path, kind) of every path, in
    which any kind other than 'link' ends a chain. Returns (path, cur, hops,
    status) where status is 'file' or 'missing_target' for ended chains and
    null for chains that never end (loops); for a loop, ``cur`` is a path on
    its cycle.

    Past its first hop a chain only passes links that point at links, so the
    number of those bounds every chain that ends; after enough doublings to
    cover it, whatever is still open is a loop. Mostly that shows much earlier.
    While some chain is open that ends, one ends in every round. Once none
    does, each round moves links on to fewer places, until all are on cycles.
    """
    k = kinds.select(F.col("path").alias("k_path"), F.col("kind").alias("k_kind"))
    state = (links.join(k, links["link_target"] == k["k_path"], "left")
             .select("path", F.col("link_target").alias("cur"),
                     F.lit(1).cast("long").alias("hops"),
                     F.when(F.col("link_target").isNull() | F.col("k_path").isNull(),
                            F.lit("missing_target"))
                      .when(F.col("k_kind") == "link", F.lit(None).cast("string"))
                      .otherwise(F.col("k_kind")).alias("status")))
    state = stored(state, "links")
    # Ended chains are kept as they are; each round rewrites only open ones.
    ended = [state.filter(F.col("status").isNotNull())]
    open_ = state.filter(F.col("status").isNull())
    pending, places = _count_open(open_)
    rounds = _rounds_for(pending + 1)
    settled = False
    while pending and rounds and not settled:
        rounds -= 1
        lookup = open_
        for piece in ended:
            lookup = lookup.unionByName(piece)
        b = lookup.select(F.col("path").alias("b_path"), F.col("cur").alias("b_cur"),
                          F.col("hops").alias("b_hops"), F.col("status").alias("b_status"))
        step = stored(
            open_.join(b, open_["cur"] == b["b_path"], "inner")
            .select("path", F.col("b_cur").alias("cur"),
                    (F.col("hops") + F.col("b_hops")).alias("hops"),
                    F.col("b_status").alias("status"))
            # A broadcast join has as many partitions as all rounds before it
            # together, which would double them with every round.
            .repartition(1 + pending // OPEN_LINKS_A_PARTITION, "path"), "links")
        ended.append(step.filter(F.col("status").isNotNull()))
        open_ = step.filter(F.col("status").isNull())
        before = pending, places
        pending, places = _count_open(open_)
        settled = (pending, places) == before
    result = open_
    for piece in ended:
        result = result.unionByName(piece)
    return result


def _cycle_lengths(cycle_links: DataFrame, n: int) -> DataFrame:
    """(path, cycle_len) for nodes on cycles: the smallest path of a cycle
    names it, found by doubling ``min`` along the cycle."""
    state = stored(cycle_links.select("path", F.col("link_target").alias("jump"),
                                      F.least("path", "link_target").alias("m")), "cycles")
    for _ in range(_rounds_for(n)):
        b = state.select(F.col("path").alias("b_path"), F.col("jump").alias("b_jump"),
                         F.col("m").alias("b_m"))
        step = stored(state.join(b, state["jump"] == b["b_path"], "inner")
                      .select("path", F.col("b_jump").alias("jump"), F.least("m", "b_m").alias("m"),
                              (F.col("b_m") < F.col("m")).alias("lower")), "cycles")
        state = step.drop("lower")
        # A name is the smallest of the stretch a jump covers. Stretches laid
        # end to end make up the cycle, so names that no jump lowers are final.
        if step.filter("lower").isEmpty():
            break
    lengths = state.groupBy("m").agg(F.count(F.lit(1)).alias("cycle_len"))
    return state.join(lengths, "m").select("path", "cycle_len")


def follow_links(store: DataFrame) -> DataFrame:
    """Resolve every link of ``store`` (one row per path).

    Returns (path, link_target, status, final_path, hops): status 'file'
    with the file reached, 'missing_target' with the absent path reached,
    or 'loop' (final_path null) when the chain visits a path twice. hops
    counts the distinct link rows passed, the first included.
    """
    nodes = store.select("path", "kind", "link_target")
    links = nodes.filter(F.col("kind") == "link").select("path", "link_target")
    walked = _walk(links, nodes.select("path", "kind"))
    ended = walked.filter(F.col("status").isNotNull())
    looping = walked.filter(F.col("status").isNull())
    if not looping.isEmpty():
        on_cycle = cut_lineage(looping.select(F.col("cur").alias("path")).distinct())
        cycle_links = links.join(on_cycle, "path", "left_semi")
        lengths = cut_lineage(_cycle_lengths(cycle_links, on_cycle.count()))
        # Tails: walk again with cycle nodes as chain ends.
        tail_links = links.join(looping.select("path"), "path", "left_semi") \
            .join(on_cycle, "path", "left_anti")
        tail_kinds = (nodes.join(on_cycle, "path", "left_anti")
                      .unionByName(on_cycle.select("path", F.lit("cycle").alias("kind"),
                                                   F.lit(None).cast("string").alias("link_target"))))
        tails = _walk(tail_links, tail_kinds.select("path", "kind"))
        tails = (tails.join(lengths.withColumnRenamed("path", "cur"), "cur")
                 .select("path", (F.col("hops") + F.col("cycle_len")).alias("hops")))
        loops = tails.unionByName(lengths.select("path", F.col("cycle_len").alias("hops")))
        loops = loops.select("path", F.lit("loop").alias("status"),
                             F.lit(None).cast("string").alias("final_path"), "hops")
    else:
        loops = None
    result = ended.select("path", "status", F.col("cur").alias("final_path"), "hops")
    if loops is not None:
        result = result.unionByName(loops)
    return result.join(links, "path").select("path", "link_target", "status", "final_path", "hops")


def resolve_link_chains(store_entries: DataFrame) -> DataFrame:
    """Every stored link followed to a file, an absent path or a loop."""
    return follow_links(dedupe_store_entries(store_entries)).select(
        "path", "status", "final_path", "hops")


def dangling_links(store_entries: DataFrame) -> DataFrame:
    """Stored links whose chain never reaches a file."""
    chains = follow_links(dedupe_store_entries(store_entries))
    return chains.filter(F.col("status") != "file").select(
        "path", "link_target", F.col("status").alias("reason"))


def path_state(paths: DataFrame, store: DataFrame, chains: DataFrame) -> DataFrame:
    """State of each distinct path against the store: 'file', 'link' (its
    chain reaches a file, given as final_path), 'dangling' or 'missing'."""
    kinds = store.select("path", "kind")
    ends = chains.select("path", "status", F.col("final_path").alias("chain_end"))
    joined = paths.select("path").distinct().join(kinds, "path", "left").join(ends, "path", "left")
    state = (F.when(F.col("kind") == "file", "file")
             .when((F.col("kind") == "link") & (F.col("status") == "file"), "link")
             .when(F.col("kind") == "link", "dangling")
             .when(F.col("kind").isNull(), "missing")
             .otherwise("missing"))
    final = (F.when(F.col("kind") == "file", F.col("path"))
             .when((F.col("kind") == "link") & (F.col("status") == "file"), F.col("chain_end")))
    return joined.select("path", state.alias("state"), final.alias("final_path"))


def catalog_path_states(files: DataFrame, file_paths: DataFrame, store: DataFrame,
                        chains: DataFrame) -> DataFrame:
    """``path_state`` of every recorded path and every canonical path."""
    paths = file_paths.select("path").unionByName(
        files.select(F.col("canonical_path").alias("path")))
    return path_state(paths, store, chains)


def stored_files(store: DataFrame) -> DataFrame:
    """Store rows of kind 'file' with a known checksum."""
    return store.filter((F.col("kind") == "file") & F.col("checksum").isNotNull())


def lost_contents(files: DataFrame, file_paths: DataFrame, store: DataFrame) -> DataFrame:
    """Contents of which no stored file with the right bytes remains."""
    held = stored_files(store).select("checksum")
    lost = files.join(held, "checksum", "left_anti")
    counts = file_paths.groupBy("checksum").agg(F.count(F.lit(1)).alias("recorded_paths"))
    return (lost.join(counts, "checksum", "left")
            .select("checksum", "canonical_path",
                    F.coalesce("recorded_paths", F.lit(0)).cast("long").alias("recorded_paths")))


def edited_paths(file_paths: DataFrame, store: DataFrame) -> DataFrame:
    """Recorded locations whose stored file now has other bytes."""
    current = stored_files(store).select("path", F.col("checksum").alias("current_checksum"))
    return (file_paths.join(current, "path")
            .filter(F.col("checksum") != F.col("current_checksum"))
            .select("checksum", "path", "current_checksum"))


def stale_catalog_paths(file_paths: DataFrame, states: DataFrame) -> DataFrame:
    """Recorded locations that storage no longer backs."""
    bad = states.filter(F.col("state").isin("missing", "dangling")).select("path", "state")
    return file_paths.join(bad, "path").select("checksum", "path", "is_symlink", "state")


def storage_statistics(files: DataFrame, file_paths: DataFrame, store: DataFrame,
                       chains: DataFrame) -> DataFrame:
    """The catalog summary plus the stored size of each content counted once,
    where its canonical path (or the end of a link there) is a file."""
    from lumicat.operators.catalog import copy_counts

    sizes = store.select("path", "kind", "size_bytes")
    link_end = chains.filter(F.col("status") == "file").select(
        "path", F.col("final_path").alias("end_path"))
    end_sizes = sizes.filter(F.col("kind") == "file").select(
        F.col("path").alias("end_path"), F.col("size_bytes").alias("end_size"))
    per_file = (files.select("checksum", F.col("canonical_path").alias("path"))
                .join(sizes, "path", "left")
                .join(link_end, "path", "left")
                .join(end_sizes, "end_path", "left")
                .select("checksum",
                        F.when(F.col("kind") == "file", F.col("size_bytes"))
                        .when(F.col("kind") == "link", F.col("end_size"))
                        .alias("size")))
    rows = copy_counts(files, file_paths).join(per_file, "checksum", "left")
    total = F.coalesce(F.sum("size"), F.lit(0)).cast("long")
    return rows.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.coalesce(F.count_if("is_duplicate"), F.lit(0)).cast("long").alias("files_with_duplicates"),
        F.coalesce(F.sum("symlink_count"), F.lit(0)).cast("long").alias("total_symlinks"),
        total.alias("total_size_bytes"),
        F.bround(total / F.lit(1048576.0), 2).alias("total_size_mb"))


_STORE_DEDUPE_SQL = """
s AS (SELECT path, kind, link_target, size_bytes, mtime FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY mtime DESC) AS rn
        FROM store_entries) WHERE rn = 1)"""

_BUILD_STORE_BODY_SQL = f"""{_STORE_DEDUPE_SQL},
h AS (SELECT resolved_path, checksum FROM (
        SELECT resolved_path, sha256(content) AS checksum,
               row_number() OVER (PARTITION BY resolved_path ORDER BY scan_id DESC, listed_at DESC) AS rn
        FROM media_objects WHERE content IS NOT NULL) WHERE rn = 1),
store AS (SELECT s.path, s.kind, s.link_target,
                 CASE WHEN s.kind = 'file' THEN h.checksum END AS checksum, s.size_bytes, s.mtime
          FROM s LEFT JOIN h ON h.resolved_path = s.path)"""

BUILD_STORE_SQL = f"WITH {_BUILD_STORE_BODY_SQL}\nSELECT * FROM store"

_CHAINS_BODY_SQL = """
walk(start, cur, visited) AS (
  SELECT path, link_target, [path] FROM s WHERE kind = 'link'
  UNION ALL
  SELECT w.start, s.link_target, list_append(w.visited, s.path)
  FROM walk w JOIN s ON s.path = w.cur
  WHERE s.kind = 'link' AND NOT list_contains(w.visited, w.cur)),
last AS (SELECT start, arg_max(cur, len(visited)) AS cur, max(len(visited)) AS hops,
                arg_max(visited, len(visited)) AS visited
         FROM walk GROUP BY start),
chains AS (
  SELECT l.start AS path,
         CASE WHEN coalesce(list_contains(l.visited, l.cur), false) THEN 'loop'
              WHEN s.kind = 'file' THEN 'file' ELSE 'missing_target' END AS status,
         CASE WHEN coalesce(list_contains(l.visited, l.cur), false) THEN NULL ELSE l.cur END AS final_path,
         l.hops::BIGINT AS hops
  FROM last l LEFT JOIN s ON s.path = l.cur)"""

RESOLVE_LINK_CHAINS_SQL = f"WITH RECURSIVE {_STORE_DEDUPE_SQL},{_CHAINS_BODY_SQL}\nSELECT * FROM chains"

DANGLING_LINKS_SQL = f"""WITH RECURSIVE {_STORE_DEDUPE_SQL},{_CHAINS_BODY_SQL}
SELECT c.path, s.link_target, c.status AS reason FROM chains c JOIN s ON s.path = c.path
WHERE c.status <> 'file'"""

_PATH_STATE_BODY_SQL = """
states AS (
  SELECT p.path,
         CASE WHEN st.kind = 'file' THEN 'file'
              WHEN st.kind = 'link' AND c.status = 'file' THEN 'link'
              WHEN st.kind = 'link' THEN 'dangling' ELSE 'missing' END AS state,
         CASE WHEN st.kind = 'file' THEN p.path
              WHEN st.kind = 'link' AND c.status = 'file' THEN c.final_path END AS final_path
  FROM (SELECT path FROM catalog_paths UNION SELECT canonical_path FROM catalog_files) p
  LEFT JOIN s st ON st.path = p.path LEFT JOIN chains c ON c.path = p.path)"""

PATH_STATE_SQL = (f"WITH RECURSIVE {_BUILD_STORE_BODY_SQL},{_CHAINS_BODY_SQL},{_PATH_STATE_BODY_SQL}\n"
                  "SELECT * FROM states")

STALE_CATALOG_PATHS_SQL = (
    f"WITH RECURSIVE {_BUILD_STORE_BODY_SQL},{_CHAINS_BODY_SQL},{_PATH_STATE_BODY_SQL}\n"
    "SELECT p.checksum, p.path, p.is_symlink, st.state FROM catalog_paths p "
    "JOIN states st ON st.path = p.path WHERE st.state IN ('missing', 'dangling')")

LOST_CONTENTS_SQL = f"""WITH {_BUILD_STORE_BODY_SQL}
SELECT f.checksum, f.canonical_path,
       (SELECT count(*) FROM catalog_paths p WHERE p.checksum = f.checksum)::BIGINT AS recorded_paths
FROM catalog_files f
WHERE f.checksum NOT IN (SELECT checksum FROM store WHERE kind = 'file' AND checksum IS NOT NULL)"""

EDITED_PATHS_SQL = f"""WITH {_BUILD_STORE_BODY_SQL}
SELECT p.checksum, p.path, st.checksum AS current_checksum
FROM catalog_paths p JOIN store st ON st.path = p.path
WHERE st.kind = 'file' AND st.checksum IS NOT NULL AND st.checksum <> p.checksum"""

STORAGE_STATISTICS_SQL = f"""WITH RECURSIVE {_BUILD_STORE_BODY_SQL},{_CHAINS_BODY_SQL},
cc AS (SELECT f.checksum, count(p.path) AS copies, count(p.path) FILTER (WHERE p.is_symlink) AS links
       FROM catalog_files f LEFT JOIN catalog_paths p ON p.checksum = f.checksum GROUP BY f.checksum),
sizes AS (
  SELECT CASE WHEN st.kind = 'file' THEN st.size_bytes
              WHEN st.kind = 'link' AND c.status = 'file' THEN e.size_bytes END AS size
  FROM catalog_files f LEFT JOIN store st ON st.path = f.canonical_path
  LEFT JOIN chains c ON c.path = f.canonical_path
  LEFT JOIN store e ON e.path = c.final_path AND e.kind = 'file'),
tot AS (SELECT coalesce(sum(size), 0)::BIGINT AS total_size_bytes FROM sizes)
SELECT (SELECT count(*) FROM cc)::BIGINT AS total_files,
       (SELECT count(*) FROM cc WHERE copies > 1)::BIGINT AS files_with_duplicates,
       (SELECT coalesce(sum(links), 0) FROM cc)::BIGINT AS total_symlinks,
       total_size_bytes, round_even(total_size_bytes / 1048576.0, 2)::DOUBLE AS total_size_mb
FROM tot"""

STORE_FROM_LISTING_SQL = r"""
WITH m AS (
  SELECT * FROM media_objects mo
  WHERE lower(regexp_extract(path, '[^/]\.([^./]+)$', 1)) IN
        ('jpg','jpeg','png','gif','tiff','tif','bmp','webp','cr2','nef','arw','dng',
         'mov','mp4','avi','mkv','wmv','flv','m4v','3gp','webm')
    AND content IS NOT NULL),
r AS (SELECT * FROM m WHERE scan_id = (SELECT max(scan_id) FROM m m2 WHERE m2.path = m.path)),
f AS (SELECT path, 'file' AS kind, NULL::VARCHAR AS link_target, x.c AS checksum,
             x.n::BIGINT AS size_bytes, x.m AS mtime
      FROM (SELECT resolved_path AS path,
                   arg_max({'c': sha256(content), 'n': octet_length(content), 'm': mtime}, listed_at) AS x
            FROM r GROUP BY resolved_path)),
l AS (SELECT path, 'link' AS kind, arg_max(resolved_path, listed_at) AS link_target,
             NULL::VARCHAR AS checksum, NULL::BIGINT AS size_bytes, NULL::TIMESTAMP AS mtime
      FROM r WHERE path <> resolved_path AND path NOT IN (SELECT path FROM f) GROUP BY path)
SELECT * FROM f UNION ALL SELECT * FROM l
"""


def stale_link_flags(file_paths: DataFrame, store: DataFrame) -> DataFrame:
    """Recorded locations whose link flag disagrees with storage: flagged as a
    link but stored as a file, or unflagged but stored as a link. Missing
    paths are left to ``stale_catalog_paths``."""
    kinds = store.select("path", F.col("kind").alias("stored_kind"))
    rows = file_paths.join(kinds, "path")
    wrong = ((F.col("is_symlink") & (F.col("stored_kind") == "file"))
             | (~F.col("is_symlink") & (F.col("stored_kind") == "link")))
    return rows.filter(wrong).select("checksum", "path", "is_symlink", "stored_kind")


STALE_LINK_FLAGS_SQL = f"""WITH {_STORE_DEDUPE_SQL}
SELECT p.checksum, p.path, p.is_symlink, s.kind AS stored_kind
FROM catalog_paths p JOIN s ON s.path = p.path
WHERE (p.is_symlink AND s.kind = 'file') OR (NOT p.is_symlink AND s.kind = 'link')"""
