"""Link chains against a brute-force walk, on built stores."""

import random

from lumicat.operators.store import follow_links, path_state
from tests.conftest import assert_same


def brute_force(rows):
    kind = {p: k for p, k, _ in rows}
    target = {p: t for p, k, t in rows if k == "link"}
    out = []
    for start in target:
        seen, cur, hops = [start], target[start], 1
        while True:
            if cur is None or cur not in kind:
                out.append((start, "missing_target", cur, hops))
                break
            if kind[cur] == "file":
                out.append((start, "file", cur, hops))
                break
            if cur in seen:
                out.append((start, "loop", None, len(seen)))
                break
            seen.append(cur)
            hops += 1
            cur = target[cur]
    return out


def _store(spark, rows):
    return spark.createDataFrame(rows, "path string, kind string, link_target string")


def test_long_chains_loops_and_tails(spark):
    rows = [("/f", "file", None)]
    rows += [(f"/c{i}", "link", f"/c{i + 1}") for i in range(40)] + [("/c40", "link", "/f")]
    rows += [("/l0", "link", "/l1"), ("/l1", "link", "/l2"), ("/l2", "link", "/l0"),
             ("/t0", "link", "/t1"), ("/t1", "link", "/l1"), ("/self", "link", "/self"),
             ("/m", "link", "/gone"), ("/n", "link", None), ("/m2", "link", "/m")]
    got = follow_links(_store(spark, rows)).select("path", "status", "final_path", "hops")
    assert_same(got, brute_force(rows))


def test_random_functional_graphs(spark):
    rnd = random.Random(7)
    for _ in range(3):
        names = [f"/p{i}" for i in range(120)]
        rows = []
        for n in names:
            r = rnd.random()
            if r < 0.15:
                rows.append((n, "file", None))
            else:
                rows.append((n, "link", rnd.choice(names + ["/absent"])))
        got = follow_links(_store(spark, rows)).select("path", "status", "final_path", "hops")
        assert_same(got, brute_force(rows))


def test_path_state(spark):
    rows = [("/f", "file", None), ("/a", "link", "/f"), ("/b", "link", "/a"),
            ("/d", "link", "/gone"), ("/x", "link", "/y"), ("/y", "link", "/x")]
    store = _store(spark, rows)
    paths = spark.createDataFrame([(p,) for p in ["/f", "/a", "/b", "/d", "/x", "/missing", "/f"]],
                                  "path string")
    got = path_state(paths, store, follow_links(store))
    assert_same(got, [("/f", "file", "/f"), ("/a", "link", "/f"), ("/b", "link", "/f"),
                      ("/d", "dangling", None), ("/x", "dangling", None),
                      ("/missing", "missing", None)])


def test_size_estimates_stay_real_over_many_rounds(spark):
    """Estimates that multiply in every round fill the memory of the driver."""
    rows = [(f"/{a}{i}", "link", f"/{b}{i}") for i in range(40) for a, b in ("xy", "yx")]
    chains = follow_links(_store(spark, rows))
    assert chains._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**60
    assert {(r.status, r.hops) for r in chains.collect()} == {("loop", 2)}
