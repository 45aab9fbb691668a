"""The command line writes the documented output forms."""

import json
import subprocess
import sys
import os

from tomeworks.sources import read_json_object

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run([sys.executable, "-m", "tomeworks", *args], env=env, capture_output=True, text=True, timeout=600)


def test_top_words_object_and_k_check(sf0001, scratch):
    out = f"{scratch}/top"
    done = run("top_words", "--tables", sf0001, "--k", "5", "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    obj = read_json_object(out)
    assert len(obj) == 5 and list(obj.values()) == sorted(obj.values(), reverse=True)
    bad = run("top_words", "--tables", sf0001, "--k", "0", "--out", f"{scratch}/bad")
    assert bad.returncode != 0 and "k must be" in bad.stderr


def test_keywords_records(sf0001, scratch):
    out = f"{scratch}/kw"
    done = run("top_tfidf_keywords", "--tables", sf0001, "--k", "2", "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    rows = [json.loads(line) for name in os.listdir(out) if name.startswith("part-") for line in open(f"{out}/{name}")]
    assert rows and set(rows[0]) == {"doc_id", "rank", "term", "tf", "score"}
    assert max(r["rank"] for r in rows) == 2


def test_folder_corpus_jobs(scratch):
    # Made-up books and side files, laid out as a folder of text files.
    books = f"{scratch}/books"
    os.makedirs(books)
    texts = {"b1.txt": "The cat\r\nthe  dog\n\nTHE cat", "b2.txt": "a\tb cat I dog", "b3.txt": "said, said, go."}
    for name, text in texts.items():
        with open(f"{books}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    with open(f"{scratch}/stop.txt", "w") as f:
        f.write("the\na\n")
    with open(f"{scratch}/punc.txt", "w") as f:
        f.write('[".", ","]\n')
    out = f"{scratch}/c"
    done = run("top_stripped_words", "--corpus", books, "--stopwords", f"{scratch}/stop.txt",
               "--punctuation", f"{scratch}/punc.txt", "--k", "3", "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    # "dog" and "said," tie at 2; the smaller raw token ranks first.
    assert list(read_json_object(out).items()) == [("cat", 3), ("dog", 2), ("said", 2)]
    (part,) = [name for name in os.listdir(out) if name.startswith("part-")]
    with open(f"{out}/{part}") as f:
        assert json.load(f) == {"cat": 3, "dog": 2, "said": 2}
    out = f"{scratch}/d"
    done = run("top_tfidf_keywords", "--corpus", books, "--punctuation", f"{scratch}/punc.txt", "--k", "1", "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    rows = [json.loads(line) for name in os.listdir(out) if name.startswith("part-") for line in open(f"{out}/{name}")]
    assert {r["doc_id"]: r["term"] for r in rows} == {"b1.txt": "the", "b2.txt": "a", "b3.txt": "said"}
    out = f"{scratch}/e"
    done = run("flat_tfidf_keywords", "--corpus", books, "--punctuation", f"{scratch}/punc.txt", "--k", "4", "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    # b1 and b3 have fewer than four terms, so "a" and "b" fill them up with 0.
    assert list(read_json_object(out).items()) == [
        ("the", 3.295837), ("cat", 0.405465), ("dog", 0.405465), ("a", 0.0),
        ("b", 0.0), ("i", 1.098612), ("said", 2.197225), ("go", 1.098612),
    ]
    out = f"{scratch}/reports"
    done = run("reports", "--corpus", books, "--stopwords", f"{scratch}/stop.txt",
               "--punctuation", f"{scratch}/punc.txt", "--k", "2", "--keywords", "1", "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    assert list(read_json_object(f"{out}/top_words").items()) == [("cat", 3), ("the", 3)]
    assert list(read_json_object(f"{out}/top_content_words").items()) == [("cat", 3), ("dog", 2)]
    assert list(read_json_object(f"{out}/top_stripped_words").items()) == [("cat", 3), ("dog", 2)]
    assert list(read_json_object(f"{out}/keywords")) == ["the", "a", "said"]
    for option in ("--k", "--keywords"):
        bad = run("reports", "--corpus", books, "--stopwords", f"{scratch}/stop.txt",
                  "--punctuation", f"{scratch}/punc.txt", option, "0", "--out", out)
        assert bad.returncode != 0 and "k must be" in bad.stderr


def test_flat_keywords_object(sf0001, scratch):
    out = f"{scratch}/flat"
    done = run("flat_tfidf_keywords", "--tables", sf0001, "--out", out)
    assert done.returncode == 0, done.stderr[-2000:]
    obj = read_json_object(out)
    assert obj and all(isinstance(v, float) and v >= 0 for v in obj.values())
