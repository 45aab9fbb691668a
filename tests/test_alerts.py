"""Alerts for lookups that the first matching delivery answers."""

from datetime import timedelta
from random import Random

from tomeworks.sources.tables import BOOK_FILES, TERM_LOOKUPS
from tomeworks.streaming import alerts
from tomeworks.streaming.alerts import LookupAlerts
from tomeworks.streaming.corpus_stream import read_deliveries

from pyspark.sql import functions as F
from test_streaming import t


def row(name, text, landed, shelf=1):
    return (f"/inbox/{name}", 1, shelf, text, None, landed, landed, None)


# Deliveries and lookups made up for the test; each list of deliveries arrives by itself.
WAVES = [
    [row("a.txt", "red fox", t(2)), row("_b.txt", "blue owl", t(2)), row("c.txt", None, t(2))],
    [row("e.txt", "Blue, old owl", t(5)), row("d.txt", "owl blue", t(5), 2), row("d.txt", "owl blue", t(5), 2)],
    [row("f.txt", "blue owl and red hen", t(8), None), row("g.txt", "hen", t(9), 3)],
]
LOOKUPS = [
    (1, t(1), None, None, "fox RED"),
    (2, t(3), None, None, "red fox"),  # answered before it was asked
    (3, t(1), None, None, "owl blue owl"),
    (4, t(4), 1, None, "blue owl"),
    (5, t(5), None, None, "blue owl"),  # answered at the moment it was asked
    (6, t(1), 3, None, "blue owl"),
    (7, t(1), None, None, "red owl"),
    (8, t(1), None, None, " "),
    (9, t(1), None, None, None),
    (10, t(1), 3, None, "hen,"),
    (11, t(1), None, None, "owl unicorn"),
]
ALERTS = [
    (1, "/inbox/a.txt", t(2)),
    (3, "/inbox/d.txt", t(5)),
    (4, "/inbox/e.txt", t(5)),
    (7, "/inbox/f.txt", t(8)),
    (10, "/inbox/g.txt", t(9)),
]


def test_alerts_once_across_restarts(spark, scratch):
    lookups = spark.createDataFrame(LOOKUPS, TERM_LOOKUPS)
    # Every delivery comes once more in the last wave.
    for wave in [*WAVES, [r for wave in WAVES for r in wave]]:
        spark.createDataFrame(wave, BOOK_FILES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = LookupAlerts(spark, lookups, F.lit(",."), f"{scratch}/out", f"{scratch}/progress")
        found.run(read_deliveries(spark, f"{scratch}/in", 1))
    assert sorted(map(tuple, found.alerts().collect())) == ALERTS


def test_no_alerts(spark, scratch):
    nobody = spark.createDataFrame([], TERM_LOOKUPS)
    assert LookupAlerts(spark, nobody, F.lit(","), f"{scratch}/out", f"{scratch}/progress").alerts().count() == 0


def test_later_deliveries_meet_open_questions_only(spark, monkeypatch):
    # Made-up deliveries of random letters; several land at the same time.
    random, letters = Random(3), "abcdefghijkl"
    deliveries = [(i, f"/{random.random()}", t(1) + timedelta(minutes=i // 3), random.choice([1, 2, None]), random.sample(letters, 4)) for i in range(300)]
    questions = [(str(i), random.sample(letters + "z", 1 + i % 4), random.choice([1, None])) for i in range(60)]
    compared, answers = [], alerts._answers

    def counted(questions, deliveries):
        compared.append(questions.count())
        return answers(questions, deliveries)

    monkeypatch.setattr(alerts, "_answers", counted)
    found = alerts.first_answers(
        spark.createDataFrame(questions, "question string, terms array<string>, shelf_id long"),
        spark.createDataFrame(deliveries, "delivery long, file_path string, landed_at timestamp, shelf_id long, terms array<string>"),
    )
    want = {q: min(((at, path) for _, path, at, on, held in deliveries if set(terms) <= set(held) and shelf in (None, on)), default=None) for q, terms, shelf in questions}
    assert {r.question: (r.landed_at, r.file_path) for r in found.collect()} == {q: first for q, first in want.items() if first}
    early = sum(first is not None and first[0] <= t(1) + timedelta(minutes=12) for first in want.values())  # in the first eighth
    assert early and (compared[0], compared[-1]) == (len(questions), len(questions) - early)
