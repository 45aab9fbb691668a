"""Command line: run one named query over a folder of tables and write it.

    python -m tomeworks top_words --tables /data/library --k 40 --out /out/top_words
    python -m tomeworks top_stripped_words --tables /data/library --stop-list en-core \\
        --punct-set classic --out /out/top_stripped
    python -m tomeworks top_tfidf_keywords --tables /data/library --k 5 --out /out/keywords

A folder of plain-text files can stand in for the tables for the word-count jobs
(``top_words``, ``top_content_words``, ``top_stripped_words``) and the keyword
jobs (``top_tfidf_keywords``, ``zero_filled_tfidf_keywords``,
``flat_tfidf_keywords``): pass ``--corpus`` with ``--stopwords`` (one word per
line) and ``--punctuation`` (every character counts)::

    python -m tomeworks top_stripped_words --corpus /data/books --stopwords stopwords.txt \
        --punctuation punc.txt --k 40 --out /out/top_stripped

``reports`` runs the three word-count jobs and the keyword job together and leaves each
result as JSON in a folder of its own::

    python -m tomeworks reports --corpus /data/books --stopwords stopwords.txt \
        --punctuation punc.txt --k 40 --keywords 5 --out /out/reports

``corpus_release`` adds a release to those in ``--out``; earlier ones stay.

Word-count jobs are written as one JSON object from term to count in rank
order, in a single file; keyword jobs as JSON records keeping doc_id (``--flat`` for one
term-to-score object); everything else as Parquet. Earlier output at
``--out`` is replaced.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tomeworks.plans import asof, changes, core, duplicates, groups, jobs, keywords, learn, profiles, release, search, sketches
from tomeworks.plans.incremental import incremental_tfidf_refresh
from tomeworks.operators import jobs as corpus_jobs
from tomeworks.operators.reports import write_reports
from tomeworks.operators.tfidf import flatten_keywords
from tomeworks.sources import (
    read_corpus,
    read_punctuation,
    read_stopwords,
    write_counts_json,
    write_json_object,
    write_keywords_json,
)

MODULES = [core, jobs, profiles, groups, search, keywords, duplicates, sketches, learn, asof, changes, release]
COUNT_OBJECTS = {"top_words", "top_content_words", "top_stripped_words", "merged_stripped_word_counts"}
KEYWORD_JOBS = {"top_tfidf_keywords", "zero_filled_tfidf_keywords", "flat_tfidf_keywords"}


def named_queries() -> dict:
    found = {"incremental_tfidf_refresh": incremental_tfidf_refresh}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (
                fn.__module__ == module.__name__
                and params[:2] == ["spark", "folder"]
                and not name.startswith(("_", "write_"))
            ):
                found[name] = fn
    found.pop("classify_books", None)
    return found


def main(argv: list[str] | None = None) -> None:
    queries = named_queries()
    parser = argparse.ArgumentParser(prog="tomeworks", description=__doc__.split("\n")[0])
    parser.add_argument("query", choices=sorted([*queries, "reports"]))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <table>.parquet files")
    source.add_argument("--corpus", help="folder of plain-text files, one document per file")
    parser.add_argument("--stopwords", help="stop-word file for --corpus")
    parser.add_argument("--punctuation", help="punctuation file for --corpus")
    parser.add_argument("--out", required=True, help="output folder (replaced)")
    parser.add_argument("--k", type=int, help="number of results (top-k queries)")
    parser.add_argument("--keywords", type=int, default=5, help="keywords of each document (reports)")
    parser.add_argument("--stop-list", help="stop list name, e.g. en-core")
    parser.add_argument("--punct-set", help="punctuation set name, e.g. classic")
    parser.add_argument("--flat", action="store_true", help="keywords as one term-to-score object")
    args = parser.parse_args(argv)

    if args.corpus:
        spark = SparkSession.builder.appName(f"tomeworks {args.query}").getOrCreate()
        result = _folder_job(spark, parser, args)
        if result is not None:
            _write(result, args)
        return

    if args.query == "reports":
        parser.error("reports needs --corpus")
    fn = queries[args.query]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    for option, param in [("k", "k"), ("stop_list", "stop_list"), ("punct_set", "punct_set")]:
        value = getattr(args, option)
        if value is not None:
            if param not in accepted:
                parser.error(f"{args.query} takes no --{option.replace('_', '-')}")
            kwargs[param] = value

    spark = SparkSession.builder.appName(f"tomeworks {args.query}").getOrCreate()
    if args.query == "validate_book_files":
        profiles.write_validated(spark, args.tables, args.out)
        return
    if args.query == "corpus_release":
        release.corpus_release(spark, args.tables, args.out, **kwargs)
        return
    _write(fn(spark, args.tables, **kwargs), args)


def _folder_job(spark, parser, args):
    docs = read_corpus(spark, args.corpus)
    k = args.k
    top = 40 if k is None else k
    if args.query == "top_words":
        return corpus_jobs.top_words(docs, top)
    if args.query in {"top_content_words", "top_stripped_words", "reports"} and not args.stopwords:
        parser.error("--stopwords is required")
    if args.query in {"top_stripped_words", "reports", *KEYWORD_JOBS} and not args.punctuation:
        parser.error("--punctuation is required")
    if args.query == "reports":
        punct = read_punctuation(spark, args.punctuation)
        return write_reports(docs, read_stopwords(spark, args.stopwords), punct, args.out, top, args.keywords)
    if args.query == "top_content_words":
        return corpus_jobs.top_content_words(docs, read_stopwords(spark, args.stopwords), top)
    if args.query == "top_stripped_words":
        stop = read_stopwords(spark, args.stopwords)
        return corpus_jobs.top_stripped_words(docs, stop, read_punctuation(spark, args.punctuation), top)
    if args.query in KEYWORD_JOBS:
        punct = read_punctuation(spark, args.punctuation)
        padded = args.query != "top_tfidf_keywords"
        found = corpus_jobs.top_keywords(docs, punct, 5 if k is None else k, zero_fill=padded)
        return flatten_keywords(found) if args.query == "flat_tfidf_keywords" else found
    parser.error(f"{args.query} needs --tables")


def _write(result, args) -> None:
    if args.query in COUNT_OBJECTS:
        write_counts_json(result, args.out, one_file=True)
    elif args.query == "top_stripped_words_collapsed":
        write_json_object(result, args.out, key="term", value="cnt", order="pos", one_file=True)
    elif args.query == "flat_tfidf_keywords":
        write_json_object(result, args.out, key="term", value="score", order="first_pos")
    elif args.query in {"top_tfidf_keywords", "zero_filled_tfidf_keywords"}:
        write_keywords_json(result, args.out, flat=args.flat)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
