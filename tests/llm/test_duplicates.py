"""Near-duplicate documents and repeated lines against all-pairs comparison, on
texts made up for the test."""

from tomeworks.llm.components import components
from tomeworks.llm.near_duplicates import near_duplicates, one_of_each
from tomeworks.llm.repeated_lines import repeated_lines, without_repeated_lines

from llm.conftest import prose


def edited(text, at):
    words = text.split(" ")
    return " ".join([*words[:at], f"other{at}", *words[at + 1 :]])


def brute_classes(rows):
    def shingles(text):
        words = (text or "").lower().split()
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    sets = {}
    for doc, text in rows:
        if doc is not None:
            sets[doc] = shingles(text)
    texts = {s: min(d for d in sets if sets[d] == s) for s in sets.values() if s}
    links = {s: [t for t in texts if t != s and len(s & t) >= 0.8 * len(s | t)] for s in texts}
    out = {}
    for doc, own in sets.items():
        seen, todo = {own}, [own]
        while todo:
            todo = [t for s in todo for t in links.get(s, []) if t not in seen and not seen.add(t)]
        out[doc] = (min(texts[s] for s in seen) if own else doc, len(links.get(own, [])))
    return out


def test_near_duplicates_equal_all_pairs(make_docs):
    base = prose(1, 200)
    rows = [(10, base), (11, base), (12, edited(base, 50)), (13, edited(edited(base, 50), 120)), (14, edited(base, 199))]
    rows += [(100 + k, edited(base, k * 3)) for k in range(60)]  # a large group of near copies
    rows += [(20 + k, prose(k + 5, 40 + k)) for k in range(20)]
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One  two"), (6, "one"), (7, prose(99, 20_000)), (7, prose(99, 20_000)), (None, base)]
    docs = make_docs(rows)
    found = near_duplicates(docs)
    got = {r.doc_id: (r.class_id, r.n_links) for r in found.collect()}
    assert got == brute_classes(rows)
    left = one_of_each(docs, found)
    assert left.columns == docs.columns
    stay = sorted((r.doc_id for r in left.collect()), key=str)
    assert stay == sorted([d for d, _ in rows if d is None or got[d][0] == d], key=str)


def test_empty_tables(make_docs):
    none = make_docs([])
    assert near_duplicates(none).count() == 0
    assert without_repeated_lines(none, repeated_lines(none)).count() == 0


def test_one_line_of_each_group_stays(make_docs):
    line, other = prose(3, 20), prose(4, 20)
    rows = [
        (1, f"{line}\n\n{other}\n{line}"),
        (2, f"{edited(line, 10)}\nown words of this text"),
        (3, f"{line}\n{other}"),  # nothing left
        (4, None), (5, ""), (6, "\n \n"), (7, "Yes."), (8, "Yes."), (None, line),
    ]
    docs = make_docs(rows)
    found = repeated_lines(docs, similarity=0.7)
    assert {r.doc_id: (r.n_lines, r.kept) for r in found.collect()} == {
        1: (3, [0, 2]), 2: (2, [1]), 3: (2, []), 4: (0, []), 5: (0, []), 6: (0, []), 7: (1, [0]), 8: (1, []),
    }
    left = without_repeated_lines(docs, found)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {
        1: f"{line}\n\n{other}", 2: "own words of this text", 4: None, 5: "", 6: "\n \n", 7: "Yes.", None: line,
    }


def brute_lines(rows, similarity=0.8):
    """Lines that stay by comparing every two lines. ``rows``: (doc_id, text), no id twice."""
    lines = {(doc, k): line for doc, text in sorted(rows) for k, line in enumerate(text.split("\n")) if line.strip()}
    sets = {line: {line[i : i + 8] for i in range(max(1, len(line) - 7))} for line in lines.values()}
    kept, seen = {doc: [] for doc, _ in rows}, set()
    for (doc, k), line in lines.items():
        if line in seen:
            continue
        kept[doc].append(k)
        seen.add(line)
        todo = [line]
        while todo:
            own = sets[todo.pop()]
            near = [t for t, s in sets.items() if t not in seen and len(own & s) >= similarity * len(own | s)]
            seen.update(near)
            todo += near
    return kept


def test_repeated_lines_equal_all_pairs(make_docs):
    common = prose(1, 60)
    rows = [(k, f"{edited(common, k % 60)}\n{prose(k + 10, 12)}\n{prose(k % 9 + 10, 13)}") for k in range(400)]
    rows += [(1000, prose(7, 30_000)), (1001, edited(prose(7, 30_000), 9)), (1002, "ab\nab\nabc"), (1003, f"é{common}\n\n é")]
    found = repeated_lines(make_docs(rows))
    assert {r.doc_id: r.kept for r in found.collect()} == brute_lines(rows)


def test_an_id_with_two_texts_is_one_document(make_docs):
    one, other = f"{prose(1, 20)}\n{prose(2, 20)}", f"{prose(3, 20)}\n{prose(3, 20)}\n{prose(4, 20)}"
    docs = make_docs([(1, one), (1, other), (1, one), (2, prose(5, 20)), (3, None), (3, ""), (None, one), (None, other)])
    found = repeated_lines(docs)
    lines = {r.doc_id: (r.n_lines, r.kept) for r in found.collect()}
    assert found.count() == 3 and lines[1] in [(2, [0, 1]), (3, [0, 2])]
    left = [(r.doc_id, r.text) for r in without_repeated_lines(docs, found).collect()]
    whole = {one} if lines[1][0] == 2 else {f"{prose(3, 20)}\n{prose(4, 20)}"}
    assert {text for doc, text in left if doc == 1} == whole
    assert sorted(text for doc, text in left if doc is None) == sorted([one, other])
    classes = near_duplicates(docs).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in classes} == {(1, 1, 0), (2, 2, 0), (3, 3, 0)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(200)] + [(1000, k) for k in range(1001, 1100)] + [(5, 5), (None, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(201)}, **{k: 1000 for k in range(1000, 1100)}}
