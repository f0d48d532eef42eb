"""Discovered keys, dependencies and references against brute force over small tables."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from starloom.plans import discovery
from starloom.sources.tables import read_tables


def small_tables(spark):
    rng = random.Random(6)
    pick = lambda n: rng.choice([None, float("nan"), *map(float, range(n))])
    rows = [(i // 2, rng.randrange(9), pick(4), rng.choice([None, "a", "A", "a "]), i * 7 % 50, i % 2) for i in range(60)]
    return spark.createDataFrame(rows, "a long, b long, c double, d string, `e.e` long, f long"), rows


def plain(rows):
    return [tuple("nan" if v != v else v for v in r) for r in rows]


def test_keys_equal_brute_force(spark):
    df, rows = small_tables(spark)
    rows, keys = plain(rows), []
    for size in range(1, 7):
        for some in combinations(range(6), size):
            if not any(set(k) <= set(some) for k in keys) and len({tuple(r[i] for i in some) for r in rows}) == len(rows):
                keys.append(some)
    assert len(keys) > 2
    assert sorted(discovery.minimal_keys(df, df.columns)) == sorted([df.columns[i] for i in k] for k in keys)


def test_repeated_rows_have_no_key(spark):
    df, _ = small_tables(spark)
    assert discovery.minimal_keys(df.union(df.limit(1)), df.columns) == []
    assert discovery.minimal_keys(df.where("false"), df.columns) == [[c] for c in df.columns]


def test_dependencies_equal_brute_force(spark):
    df, rows = small_tables(spark)
    rows, want = plain(rows), []
    for i, x in enumerate(df.columns):
        for j, y in enumerate(df.columns):
            if i != j:
                counts, best = Counter((r[i], r[j]) for r in rows), Counter()
                for (v, _), n in counts.items():
                    best[v] = max(best[v], n)
                bad = len(rows) - sum(best.values())
                want.append((x, y, bad, bad / len(rows), len(best)))
    assert sorted(map(tuple, discovery.dependencies(df, df.columns).collect())) == sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_references_equal_brute_force(spark, folder, request):
    tables = dict(zip(discovery.STORED_TABLES, read_tables(spark, request.getfixturevalue(folder), *discovery.STORED_TABLES)))
    values = {(t, f.name, f.dataType.simpleString()): Counter(r[0] for r in df.select(f"`{f.name}`").collect() if r[0] is not None)
              for t, df in tables.items() for f in df.schema if f.dataType.simpleString() != "double"}
    want = []
    for (t, c, kind), mine in values.items():
        for (u, d, other), theirs in values.items():
            orphans = sum(n for v, n in mine.items() if v not in theirs)
            if t != u and kind == other and mine and 10 * orphans <= mine.total():
                want.append((t, c, u, d, mine.total(), orphans, theirs.total() - len(theirs)))
    assert sorted(map(tuple, discovery.references(tables).collect())) == sorted(want)


def test_a_transaction_is_identified_by_its_number(spark, sf001):
    keys = [set(r.key_columns.split(", ")) for r in discovery.key_discovery(spark, sf001).collect()]
    assert {"trans_num"} in keys and not any(a < b for a in keys for b in keys)


def test_only_repeated_pairs_of_values_are_stored(spark, monkeypatch):
    df, _ = small_tables(spark)
    stored, keep = [], discovery.materialize
    monkeypatch.setattr(discovery, "materialize", lambda rows, name: stored.append((name, keep(rows, name))) or stored[-1][1])
    discovery.dependencies(df, df.columns)
    pairs = [rows for name, rows in stored if name == "value_pairs"]
    assert pairs and all(rows.where("count < 2").isEmpty() for rows in pairs)


def test_keys_are_the_same_after_a_search_of_some_rows(spark, monkeypatch):
    df, _ = small_tables(spark)
    whole, searched, search = discovery.minimal_keys(df, df.columns), [], discovery.search_keys
    monkeypatch.setattr(discovery, "FIRST_ROWS", 20)
    monkeypatch.setattr(discovery, "search_keys", lambda rows, *more: searched.append(rows.count()) or search(rows, *more))
    assert discovery.minimal_keys(df, df.columns) == whole
    assert searched[0] < searched[1] == 60
