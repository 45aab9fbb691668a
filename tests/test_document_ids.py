"""Numbering and counting documents moves no text."""

import re

from tomeworks.plans.context import Library


def test_no_text_crosses_a_shuffle(spark, sf001, data_root):
    for folder in (sf001, f"{data_root}/odd"):
        lib = Library(spark, folder)
        assert sorted(lib.document_ids.collect()) == sorted(lib.corpus.select("doc_id").collect())
    plan = lib.document_ids._jdf.queryExecution().executedPlan().toString().splitlines()
    text = re.search(r"content#\d+", next(line for line in plan if "FileScan" in line and "content#" in line))[0]
    users = [line for line in plan if re.search(rf"{text}\b", line)]
    assert users and all(re.search(r"FileScan|Project|Filter", line) for line in users)
