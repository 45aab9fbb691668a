"""Bursts against an enumeration of all assignments of days, and a planted one."""

import datetime as dt
from itertools import product
from math import log

import numpy as np

from tomeworks.operators.bursts import burst_days, term_bursts


def cost(days, held, documents, p):
    total = before = 0
    for burst, r, d in zip(days, held, documents, strict=True):
        share = 2 * p if burst else p
        total += -r * log(share) - (d - r) * log(1 - share) + (log(len(documents)) if burst and not before else 0)
        before = burst
    return total


def test_cheapest_of_all_assignments():
    made = np.random.default_rng(3)
    documents = np.array([4, 0, 6, 3, 0, 0, 9, 5, 2])
    held = made.binomial(documents, made.choice([0.05, 0.4, 0.9], (40, len(documents))))
    held = held[(held.sum(1) > 0) & (held.sum(1) * 2 < documents.sum())]
    share = held.sum(1) / documents.sum()
    found, _ = burst_days(held.astype(float), documents.astype(float), share)
    assert found.any()
    for own, row, p in zip(found, held, share, strict=True):
        costs = {days: cost(days, row, documents, p) for days in product((0, 1), repeat=len(documents))}
        least = min(costs.values())
        best = [days for days, c in costs.items() if c <= least + 1e-9]
        assert tuple(own.astype(int)) in best and own.sum() == min(map(sum, best))


def test_planted_burst(spark):
    # Ten documents a day for 40 days, made up for the test: "comet" is in one of
    # every second day, and in nine on each of three days; "rare" is in two.
    start = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = []
    for day in range(40):
        for doc in range(10):
            terms = ["every"] + (["comet"] if doc < (9 if 20 <= day <= 22 else day % 2) else []) + (["rare"] if day == 5 and doc < 2 else [])
            rows += [(f"{day}-{doc}", term, start + dt.timedelta(days=day)) for term in terms]
    found = term_bursts(spark.createDataFrame(rows, "doc_id string, term string, modified_at timestamp")).collect()
    held = [9 if 20 <= day <= 22 else day % 2 for day in range(40)]
    p = sum(held) / 400
    weight = sum(r * log(2) + (10 - r) * (log(1 - 2 * p) - log(1 - p)) for r in held[20:23])
    assert [tuple(r)[:4] for r in found] == [("comet", dt.date(2026, 3, 21), dt.date(2026, 3, 23), 27)]
    assert abs(found[0].weight - weight) < 0.001


def test_no_documents(spark):
    assert term_bursts(spark.createDataFrame([], "doc_id string, term string, modified_at timestamp")).count() == 0
