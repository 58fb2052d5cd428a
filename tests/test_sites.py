"""Site ranks against the exact solution of their equations; all sites are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from conftest import tables_dir

from logmill.operators.ranking import link_ranks
from logmill.plans import exports, sites


def exact_ranks(ids, links):
    """Solve the equations directly, from a matrix of what each vertex gives to each other one."""
    ids = sorted(ids)
    at = {v: i for i, v in enumerate(ids)}
    given = np.zeros((len(ids), len(ids)))
    for (source, target), n in links.items():
        if source != target:
            given[at[target], at[source]] += n
    received = given.sum(axis=1).astype(int)
    totals = given.sum(axis=0)
    given[:, totals == 0] = 1 / len(ids)
    given[:, totals > 0] /= totals[totals > 0]
    ranks = np.linalg.solve(np.eye(len(ids)) - 0.85 * given, np.full(len(ids), 0.15 / len(ids)))
    return {v: (received[i], ranks[i]) for v, i in at.items()}


def assert_ranks(rows, want):
    assert {r[0] for r in rows} == set(want) and len(rows) == len(want)
    assert sum(r[2] for r in rows) == pytest.approx(1)
    for v, n, rank in rows:
        assert n == want[v][0]
        assert rank == pytest.approx(want[v][1], rel=1e-4)


@pytest.mark.parametrize("links", [
    {(1, 2): 1, (2, 1): 1, (3, 1): 5, (3, 3): 9, (4, 5): 2},  # a closed pair, a link within, ends and a loner
    {(i, (5 * i + 1) % 40): 1 for i in range(40)} | {(i, 7): 3 for i in range(40, 90)},  # a hot vertex
    {(1, 1): 4},
    {},
])
def test_ranks_solve_their_equations(spark, links):
    ids = {v for pair in links for v in pair} | {1000}
    rows = link_ranks(
        spark.createDataFrame([(i,) for i in ids], "id long"),
        spark.createDataFrame([(*pair, n) for pair, n in links.items()], "source long, target long, n long"),
    )
    assert_ranks([tuple(r) for r in rows.collect()], exact_ranks(ids, links))


def test_a_page_belongs_to_the_site_that_links_name(spark):
    rows = [
        (b"a.test/1", b"l", b"", b"b.test/x"),
        (b"xa.test/2", b"l", b"", b"a.test"),  # salted: only a.test is named
        (b"b.test/1", b"m", b"", b"\x00"),
        (b"\xffb.test", b"l", b"1", b"/rooted"),
        (b"\xffb.test", b"l", b"2", b"\xfe\xff/not text"),
        (b"lone.test", b"d", b"title", b"a/b"),
        (b"", b"d", b"title", b""),
    ]
    cells = spark.createDataFrame(rows, "row_key binary, family binary, qualifier binary, value binary")
    found, links = sites.site_links(cells)
    assert Counter(bytes(r.id) for r in found.collect()) == Counter([b"a.test", b"b.test", b"", b"\xfe\xff", b"lone.test"])
    assert {(bytes(r.source), bytes(r.target)): r.n for r in links.collect()} == {
        (b"a.test", b"b.test"): 1, (b"a.test", b"a.test"): 1, (b"b.test", b""): 1, (b"b.test", b"\xfe\xff"): 1,
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_site_ranks_of_the_page_table(spark, scale):
    cells = [(bytes(r.row_key), bytes(r.family), bytes(r.value)) for r in exports.latest_page_cells(spark, tables_dir(scale)).collect()]
    targets = {v.split(b"/")[0] for _, f, v in cells if f == b"l"}

    def own(key):
        whole, plain = key.split(b"/")[0], key[1:].split(b"/")[0]
        return plain if whole not in targets and plain in targets else whole

    links = Counter((own(k), v.split(b"/")[0]) for k, f, v in cells if f == b"l")
    want = exact_ranks({own(k) for k, _, _ in cells} | targets, links)
    assert_ranks([(bytes(r.site), r.n_links, r.rank) for r in sites.site_rank_job(spark, tables_dir(scale)).collect()], want)
