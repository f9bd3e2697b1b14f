"""Accounts matched by name, compared with trying every pair."""

from __future__ import annotations

import datetime as dt
import random

from martcraft.operators.similarity import similar_names
from martcraft.plans.account_matching import accounts_by_name


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_similar_names_are_found(spark):
    rng = random.Random(7)
    names = {"".join(rng.choices("abé🙂", k=rng.randint(0, 6))) for _ in range(150)} | {"x" * 200, "x" * 198}
    table = spark.createDataFrame([(n,) for n in names], "n string")
    got = {(r.name, r.other): r.edits for r in similar_names(table, table).collect()}
    assert got == {(a, b): d for a in names for b in names if (d := _edits(a, b)) <= 2}


def test_shortened_names_are_never_broadcast(spark):
    plan = similar_names(*[spark.createDataFrame([("ana garcia",)], "n string")] * 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [rest" in plan and "Broadcast" not in plan


def test_best_match_of_each_account(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        last = rng.choice(["Garcia", "Gracia", "Garca", "Müller", "Muller", "Meier", "O'Neil"])
        signup = rng.choice([None, *[dt.date(2025, 1, 1) + dt.timedelta(rng.randint(0, 20)) for _ in range(9)]])
        rows.append((f"C-{i:03}", rng.choice(["Ana", "ANNA", "Bo"]), last, rng.choice([None, "e@a.example"]), signup))
    rows.append(("C-X", "Nobody", "Like This", None, None))
    expected = {}
    for own, first, last, email, signup in rows:
        if email is None:
            near = [(_edits(f"{first} {last}".lower(), f"{f} {x}".lower()), d is None or signup is None,
                     abs((d - signup).days) if d and signup else 0, c) for c, f, x, e, d in rows if e]
            fewest = min(near)[0]
            if fewest <= 2:
                expected[own] = (min(near)[3], fewest, sum(n[0] == fewest for n in near))
    customers = spark.createDataFrame(rows, "customer_id string, first_name string, last_name string, email string, signup_date date")
    assert {r[0]: tuple(r)[1:] for r in accounts_by_name(customers).collect()} == expected
