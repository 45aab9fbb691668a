"""Version history and delivery checks against plain-Python brute force."""


from tomeworks.operators.corpus import corpus_version_history, validate_book_files
from tomeworks.sources.tables import BookTables


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_version_history_brute_force(spark, data_root):
    t = BookTables(spark, f"{data_root}/odd")
    files = {tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in _rows(t.book_files)}
    files = [dict(r) for r in files]
    removals = _rows(t.file_removals)
    expect = {}
    paths = {r["file_path"] for r in files}
    for p in paths:
        versions = sorted((r for r in files if r["file_path"] == p), key=lambda r: (r["modified_at"], r["landed_at"]))
        rem = sorted(r["removed_at"] for r in removals if r["file_path"] == p)
        for i, v in enumerate(versions):
            nxt = versions[i + 1]["landed_at"] if i + 1 < len(versions) else None
            first = next((x for x in rem if x >= v["landed_at"]), None)
            removed = first is not None and (nxt is None or first < nxt)
            valid_to = first if removed else nxt
            expect[(p, i + 1)] = (v["modified_at"], v["landed_at"], valid_to, removed)
    got = {(r["file_path"], r["version_no"]): (r["modified_at"], r["valid_from"], r["valid_to"], r["removed"])
           for r in _rows(corpus_version_history(t.book_files, t.file_removals))}
    # Versions tying on both times may come in either order; compare those as sets.
    assert set(got) == set(expect)
    assert sorted(got.values(), key=str) == sorted(expect.values(), key=str)


def test_validation_brute_force(spark, data_root):
    t = BookTables(spark, f"{data_root}/odd")
    files = _rows(t.book_files)
    catalog = {r["book_id"] for r in _rows(t.book_catalog)}
    counts = {}
    for r in files:
        key = tuple(sorted(r.items(), key=lambda kv: kv[0]))
        counts[key] = counts.get(key, 0) + 1
    expect = []
    for key, copies in counts.items():
        r = dict(key)
        c = r["content"]
        newer = any(
            o["file_path"] == r["file_path"] and (o["modified_at"], o["landed_at"]) > (r["modified_at"], r["landed_at"])
            for o in files
        )
        faults = []
        if c is None:
            faults.append("null_content")
        if c == "":
            faults.append("empty_content")
        if r["byte_size"] is not None and c is not None and r["byte_size"] != len(c.encode("utf-8")):
            faults.append("size_mismatch")
        if r["byte_size"] is None:
            faults.append("size_unknown")
        if r["file_path"].rsplit("/", 1)[-1][:1] in ("_", "."):
            faults.append("hidden_name")
        if c is not None and "�" in c:
            faults.append("replacement_char")
        if r["book_id"] is None or r["book_id"] not in catalog:
            faults.append("unknown_book")
        if copies > 1:
            faults.append("repeated")
        if newer:
            faults.append("superseded")
        faults.sort()
        quarantined = "null_content" in faults or "size_mismatch" in faults
        expect.append((r["file_path"], r["modified_at"], r["landed_at"], copies, tuple(faults), quarantined))
    got = [(r["file_path"], r["modified_at"], r["landed_at"], r["copies"], tuple(r["faults"]), r["quarantined"])
           for r in _rows(validate_book_files(t.book_files, t.book_catalog))]
    assert sorted(got, key=str) == sorted(expect, key=str)
