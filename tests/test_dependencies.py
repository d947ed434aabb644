"""Column dependencies equal a comparison of all pairs of rows."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tessera.operators import dependencies
from tessera.operators.dependencies import column_dependencies
from tessera.plans.houses import house_column_dependencies, house_sales


def _brute_force(rows, cols):
    rows = {tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows}
    holds, found = set(), set()
    for size in (1, 2):
        for key in combinations(range(len(cols)), size):
            for d in set(range(len(cols))) - set(key):
                if any(((k,), d) in holds for k in key):
                    continue
                groups = defaultdict(list)
                for r in rows:
                    if r[d] is not None and all(r[k] is not None for k in key):
                        groups[tuple(r[k] for k in key)].append(r[d])
                if all(len(set(g)) == 1 for g in groups.values()):
                    holds.add((key, d))
                    repeated = sum(len(g) > 1 for g in groups.values())
                    if repeated:
                        found.add((cols[key[0]], cols[key[1]] if size == 2 else None, cols[d], repeated))
    return found


@pytest.mark.parametrize("n", [0, 1, 400])
def test_same_as_comparing_rows(spark, n):
    rng = random.Random(n)
    rows = []
    for _ in range(n):
        a, b = rng.randint(0, 30), rng.randint(0, 5)
        x = rng.choice([0.0, -0.0, math.nan, 1.5])
        rows.append((a, b, f"{a % 7}", (a * b) % 11, x, rng.choice([None, "", "k"]), rng.randint(0, 300)))
    rows += rows[:20]
    names = ["a", "b", "from_a", "from_both", "x", "rare", "set"]
    frame = spark.createDataFrame(rows, "a int, b int, from_a string, from_both int, x double, rare string, set int")
    got = [tuple(r) for r in column_dependencies(frame, names).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _brute_force(rows, names)
    if n == 400:
        assert {r[:3] for r in got} >= {("a", None, "from_a"), ("a", "b", "from_both")}


def test_first_trials_settle_nothing_wrongly(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "ROWS_TRIED_FIRST", 40)
    rng = random.Random(3)
    # "almost" follows from "a" but for one row, which the first trials may miss.
    rows = [(a, b, a % 7, a * b % 11, a % 5 if i else 9)
            for i, (a, b) in enumerate((rng.randint(0, 90), rng.randint(0, 5)) for _ in range(600))]
    names = ["a", "b", "from_a", "from_both", "almost"]
    got = [tuple(r) for r in column_dependencies(spark.createDataFrame(rows, names), names).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _brute_force(rows, names)


def test_house_sales(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    sales = house_sales(spark, data_dir)
    got = {tuple(r) for r in house_column_dependencies(spark, data_dir).collect()}
    assert got == _brute_force([tuple(r) for r in sales.collect()], sales.columns)
