"""Rearranged texts against a plain Python version, on odd texts made up for the
test."""

import random
import re
from hashlib import sha256

from tomeworks.llm.fill_in_middle import fill_in_middle, restored

UNITS = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")
PARTS = [" ", "  ", "\n", "\t", "\r\n", "a", "bc", "é", "中文", "　", "\xa0", "\x00", "\x1c", "😀", "<P", ">", "<", "the"]


def plainly(doc, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_plain_version(make_docs):
    random.seed(3)
    rows = [(k, "".join(random.choices(PARTS, k=random.randint(0, 30)))) for k in range(800)]
    rows += [(k, None) for k in range(5)] + [(k, "a <M> b") for k in range(9)] + [(7, "again"), (7, "again"), (None, "x y z")]
    rows += [(k, "word \n" * 40_000) for k in range(900, 906)]
    made = fill_in_middle(make_docs(rows)).withColumn("back", restored("output", "form")).collect()
    got = sorted((r.doc_id or -1, *tuple(r)[1:], ) for r in made if r.form != "plain")
    want = sorted((d or -1, *w, t) for d, t in rows if (w := plainly(d, t))[1] != "plain")
    assert got == want and {r[2] for r in got} == {"psm", "spm"}
    plain = sorted((r.doc_id or -1, r.n, r.output, r.back) for r in made if r.form == "plain")
    assert plain == sorted((d or -1, w[0], w[4], t or "") for d, t in rows if (w := plainly(d, t))[1] == "plain")


def test_empty_table(make_docs):
    assert fill_in_middle(make_docs([])).count() == 0
