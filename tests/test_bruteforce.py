"""Analyses without a SQL statement, checked against plain-Python brute force on small inputs."""

import datetime
import itertools
import re
from collections import Counter, defaultdict

import pytest

from beatwise.plans import codes, groups
from beatwise.sources import tables as t


def _strict_date(text):
    if text is None or not re.fullmatch(
            r"[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)", text):
        return None
    try:
        return datetime.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p").date()
    except ValueError:
        return None


def brute_groups(rows):
    """Union-find over all pairs of nodes at the same address at most one day apart."""
    nodes = set()
    for incident_id, location, occurred_at in rows:
        address = re.sub(r"\s+", " ", location or "").strip().upper()
        day = _strict_date(occurred_at)
        if address and day is not None:
            nodes.add((incident_id, address, day))
    parent = {n[0]: n[0] for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_address = defaultdict(list)
    for n in nodes:
        by_address[n[1]].append(n)
    for items in by_address.values():
        for a, b in itertools.combinations(items, 2):
            if abs((a[2] - b[2]).days) <= 1:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(set)
    for i in parent:
        comp[find(i)].add(i)
    out = set()
    for members in comp.values():
        if len(members) >= 2:
            for m in members:
                out.add((m, min(members), len(members)))
    return out


def test_linked_groups_match_brute_force(spark, sf_small):
    inc = t.incidents(spark, sf_small)
    rows = [tuple(r) for r in inc.select("incident_id", "location", "occurred_at").collect()]
    got = {tuple(r) for r in groups.linked_incident_groups(inc).collect()}
    assert got == brute_groups(rows)


def _code_sets(rows):
    sets = defaultdict(set)
    for incident_id, text in rows:
        if text is None:
            continue
        for tok in text.split(" "):
            if tok:
                sets[incident_id].add(tok)
    return {k: v for k, v in sets.items() if v}


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_frequent_code_sets_match_brute_force(spark, request, scale):
    folder = request.getfixturevalue(scale)
    inc = t.incidents(spark, folder)
    sets = _code_sets(inc.select("incident_id", "codes").collect())
    n = len(sets)
    need = 0.01 * n
    counts = Counter()
    level = {frozenset([c]) for s in sets.values() for c in s}
    while level:
        c = Counter({cand: sum(1 for s in sets.values() if cand <= s) for cand in level})
        frequent = {k: v for k, v in c.items() if v >= need}
        counts.update(frequent)
        keys = list(frequent)
        level = {a | b for a, b in itertools.combinations(keys, 2) if len(a | b) == len(a) + 1}
    want = {(tuple(sorted(k)), len(k), v) for k, v in counts.items()}
    got = {(tuple(r["codes"]), r["size"], r["reports"])
           for r in codes.frequent_code_sets(inc).collect()}
    assert got == want


def test_code_pairs_pruning_is_exact(spark, odd_dir):
    inc = t.incidents(spark, odd_dir)
    pruned = {tuple(r) for r in codes.mo_code_pairs(inc, n=50, seed_codes=5).collect()}
    unpruned = {tuple(r) for r in codes.mo_code_pairs(inc, n=50, seed_codes=100000).collect()}
    assert pruned == unpruned


def _components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(300)],
    [(7, i) for i in range(200)] + [(5, 5), (None, 3), (500, 501), (501, 500)],
    [((i * 37) % 211, (i * 91) % 211) for i in range(90)],
    [],
], ids=["long chain", "star with odd rows", "random", "empty"])
def test_connected_components_match_union_find(spark, links):
    from beatwise.operators.graph import connected_components
    edges = spark.createDataFrame(links, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert got == _components(links)


def test_weapon_codes_by_join_equal_those_within_the_row(spark, odd_dir):
    from beatwise.plans.weapons import with_weapon_flag
    rows, lines = t.incidents(spark, odd_dir).select("incident_id", "codes"), t.code_lines(spark, odd_dir)
    short, long = (Counter(map(tuple, with_weapon_flag(rows, lines, max_codes=n).select("incident_id", "codes", "_weapon").collect()))
                   for n in (2000, 0))
    assert short == long and any(flag for _, _, flag in short)


def test_current_versions_do_not_depend_on_row_order(spark, odd_dir):
    from beatwise.plans.revisions import current_versions
    inc, rev = t.incidents(spark, odd_dir), t.revisions(spark, odd_dir)
    shuffled = inc.repartition(7, "status").sortWithinPartitions("lat")
    assert Counter(map(tuple, current_versions(inc, rev).collect())) == Counter(map(tuple, current_versions(shuffled, rev).collect()))


@pytest.mark.parametrize("job", ["nearest_station", "incidents_nearer_other_station"])
def test_station_search_by_grid_equals_comparing_all(spark, sf_small, job):
    from beatwise.plans import spatial
    inc, stations = t.incidents(spark, sf_small), t.stations(spark, sf_small)
    all_pairs, grid = (sorted(map(tuple, getattr(spatial, job)(inc, stations, n).collect())) for n in (300, 0))
    assert [r[:-1] for r in grid] == [r[:-1] for r in all_pairs] and len(grid) > 0
    assert [r[-1] for r in grid] == pytest.approx([r[-1] for r in all_pairs])


def test_code_sets_are_mined_in_small_partitions(spark, monkeypatch):
    from pyspark.ml.fpm import FPGrowth
    sizes, fit = [], FPGrowth.fit

    def measured(self, sets):
        sizes.extend(sets.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect())
        return fit(self, sets)

    monkeypatch.setattr(FPGrowth, "fit", measured)
    monkeypatch.setattr(codes, "SETS_PER_PARTITION", 100, raising=False)
    table = spark.range(2000).selectExpr("id AS incident_id", "IF(id % 2 = 0, '0100 0200', '0100') AS codes").coalesce(1)
    found = {tuple(r["codes"]): r["reports"] for r in codes.frequent_code_sets(table).collect()}
    assert found == {("0100",): 2000, ("0200",): 1000, ("0100", "0200"): 1000}
    assert sum(sizes) == 2000 and max(sizes) < 400
