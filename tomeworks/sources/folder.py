"""A folder of plain-text files as a corpus, one document per file.

Reading uses Spark's whole-text file source, so a file is one row however
large the folder; writing fans the documents out over the executors, each
task writing the files of its own rows through Arrow's filesystem layer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomeworks.session import arrow_filesystem, hadoop_path

INBOX_PREFIX = "/corpus/inbox/"


def _root_without_scheme(root: str) -> str:
    r = root.rstrip("/")
    return r[len("file:") :] if r.startswith("file:") else r


def read_corpus(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read every file under ``folder`` (subfolders included, any extension)
    as one document: columns ``doc_id`` and ``text``.

    ``doc_id`` is ``prefix`` followed by the file's path relative to the
    folder, with URL escapes undone so names keep their spaces. Text is the
    file decoded as UTF-8, byte-order mark and line breaks kept; undecodable
    bytes become U+FFFD. Empty files and paths with a segment starting with
    ``_`` or ``.`` give no row."""
    raw = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    anchor = _root_without_scheme(folder) + "/"
    # Hadoop paths escape '%' and spaces but keep '+', which URL decoding
    # would otherwise turn into a space.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = path.substr(F.instr(path, F.lit(anchor)) + F.lit(len(anchor)), F.length(path))
    return (
        raw.select(rel.alias("rel"), F.col("value").alias("text"))
        .filter(~F.regexp_like("rel", F.lit("(^|/)[._]")))
        .filter(F.length("text") > 0)
        .select(F.concat(F.lit(prefix), F.col("rel")).alias("doc_id"), "text")
    )


def _writer(filesystem, base: str):
    """Per-partition writer; ``filesystem`` is resolved once on the driver
    and shipped with the closure, so the task imports nothing of ours."""
    base = base.rstrip("/")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: set[str] = set()
        for batch in batches:
            rels = batch.column("rel").to_pylist()
            texts = batch.column("text").to_pylist()
            sizes = []
            for rel, text in zip(rels, texts):
                data = (text or "").encode("utf-8")
                target = f"{base}/{rel}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rels, pa.string()), pa.array(sizes, pa.int64())],
                names=["rel", "n_bytes"],
            )

    return write_batches


def write_corpus_folder(corpus: DataFrame, root: str, prefix: str = INBOX_PREFIX) -> dict:
    """Write each document's text, UTF-8 encoded, as one file under ``root``.

    The file's path under ``root`` is ``doc_id`` without ``prefix``; names
    keep their spaces, case and extensions. ``root`` should be a new folder.
    Each executor task writes the files of its own partition. Returns the
    number of files and bytes written."""
    rel = F.when(F.col("doc_id").startswith(prefix), F.col("doc_id").substr(len(prefix) + 1, 1 << 30)).otherwise(
        F.col("doc_id")
    )
    rows = corpus.select(rel.alias("rel"), F.col("text"))
    bad = rows.filter(F.col("rel").rlike(r"(^|/)\.\.(/|$)") | (F.col("rel") == "")).limit(1).count()
    if bad:
        raise ValueError("document ids must name paths inside the folder")
    out_schema = T.StructType(
        [T.StructField("rel", T.StringType()), T.StructField("n_bytes", T.LongType())]
    )
    written = rows.mapInArrow(_writer(*arrow_filesystem(hadoop_path(corpus.sparkSession, root)[1].toString())), out_schema)
    summary = written.agg(F.count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes")).first()
    return {"n_files": summary["n_files"], "n_bytes": summary["n_bytes"] or 0}
