"""Upload sessions that stream in equal those worked out at once."""

import datetime as dt

from tomeworks.sources.tables import BOOK_FILES
from tomeworks.streaming.corpus_stream import read_deliveries
from tomeworks.streaming.sessions import UploadSessions

from test_streaming import t

DAY = dt.timedelta(days=1)


def row(book, modified, landed, text="one two", name="v.txt"):
    return (f"/inbox/{name}", book, 1, text, 7, modified, landed, None)


# Deliveries made up for the test, in three groups that arrive one after another.
WAVES = [
    [row(1, t(1), t(1, 1)), row(1, t(1), t(1, 1)), row(1, t(4), t(4, 1)), row(2, t(2), t(4, 2), None), row(None, t(3), t(4, 3)), row(2, t(9), t(4, 4))],
    [row(1, t(10), t(10)), row(2, t(8), t(10, 1)), row(2, t(2), t(13), name="late.txt")],
    [row(1, t(7), t(14)), row(1, t(1), t(25), name="too late.txt"), row(3, t(28), t(28)), row(2, t(28, 1), t(28, 2))],
]


def sessions(rows, pause, delay):
    """One after another, over all rows at once."""
    kept = sorted({(r[1], r[5], r[6], r[0], r[3]) for r in rows if r[1] and r[6] - delay <= r[5] <= r[6]}, key=str)
    out = []
    for book in sorted({r[0] for r in kept}):
        for _, at, _, _, text in sorted((r for r in kept if r[0] == book), key=lambda r: r[1]):
            if out and out[-1][0] == book and at - out[-1][2] <= pause:
                out[-1][2], out[-1][3], out[-1][4] = at, out[-1][3] + 1, out[-1][4] + len((text or "").split())
            else:
                out.append([book, at, at, 1, len((text or "").split())])
    return sorted(map(tuple, out))


def test_late_rows_and_restarts(spark, scratch):
    for delay in (12 * DAY, 40 * DAY):
        root = f"{scratch}/{delay.days}"
        for wave in WAVES:
            spark.createDataFrame(wave, BOOK_FILES).coalesce(1).write.mode("append").parquet(f"{root}/in")
            found = UploadSessions(spark, f"{root}/out", f"{root}/progress", 3 * DAY, delay)
            found.run(read_deliveries(spark, f"{root}/in", 1))
        every = [r for wave in WAVES for r in wave]
        assert sorted(map(tuple, found.sessions().collect())) == sessions(every, 3 * DAY, delay)
        outside = {r.file_path for r in found.outside().collect()}
        assert outside == {"/inbox/v.txt"} | ({"/inbox/too late.txt"} if delay < 20 * DAY else set())
    closed = spark.read.parquet(f"{scratch}/12/out/closed/*")
    assert closed.count() == 3 and found.sessions().count() == 5


def test_nothing_arrived(spark, scratch):
    assert UploadSessions(spark, f"{scratch}/out", f"{scratch}/progress").sessions().count() == 0
