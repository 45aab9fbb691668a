"""Tell searchers when the first file arrives that answers their search.

Lookups that ask for the same terms in the same scope are one question. A question is
settled by the first delivery that holds all its terms, and later deliveries are no
longer compared with it. Whoever asked before that delivery landed gets an alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeworks.operators.corpus import hidden_name
from tomeworks.operators.tokens import distinct_keyword_terms
from tomeworks.plans.search import requests_of, terms_of_lookups
from tomeworks.session import stored
from tomeworks.streaming.changelog import ChangeLog


#: Shares of the deliveries, the earliest first, that are compared before the rest.
EARLIEST = (1 / 64, 1 / 8)


def first_answers(questions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The first delivery, by ``landed_at`` and ``file_path``, with all terms of each
    question. Columns: question, landed_at, file_path.

    ``questions`` has question, terms and shelf_id (null: any shelf), ``deliveries``
    has delivery, file_path, landed_at, shelf_id and terms. The earliest deliveries
    settle most questions, and the others are compared with those still open only."""
    landed = F.unix_micros("landed_at")
    ends = deliveries.agg(F.percentile_approx(landed, list(EARLIEST))).first()[0] or []
    found, after = None, None
    for end in [*sorted(set(ends)), None]:
        part = deliveries if after is None else deliveries.filter(landed > after)
        answers = stored(_answers(questions, part if end is None else part.filter(landed <= end)), "answers")
        questions = questions.join(answers, "question", "left_anti")
        found, after = answers if found is None else found.unionByName(answers), end
    return found


def _answers(questions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``first_answers`` in one step. Only deliveries with a question's rarest term are
    compared with it."""
    asked = questions.select("question", F.explode("terms").alias("term"))
    postings = deliveries.select("delivery", F.col("shelf_id").alias("_shelf"), F.explode("terms").alias("term"))
    postings = postings.join(asked.select("term").distinct(), "term", "left_semi")
    found_in = postings.groupBy("term").agg(F.count("*").alias("_n"))
    rarest = (
        asked.join(found_in, "term", "left")
        .groupBy("question")
        .agg(F.min_by("term", "_n").alias("term"), F.every(F.col("_n").isNotNull()).alias("_all_found"))
        .filter("_all_found")
    )
    # Stored, so that the join can split a term that very many deliveries hold.
    keys = stored(rarest.join(questions, "question").select("question", "term", F.col("terms").alias("_asked"), "shelf_id"), "questions")
    candidates = keys.join(postings, "term").filter(F.col("shelf_id").isNull() | (F.col("shelf_id") == F.col("_shelf")))
    texts = deliveries.select("delivery", "landed_at", "file_path", "terms")
    holds_all = F.forall("_asked", lambda term: F.array_contains("terms", term))
    answers = candidates.select("question", "_asked", "delivery").join(texts, "delivery").filter(holds_all)
    return answers.groupBy("question").agg(F.min(F.struct("landed_at", "file_path")).alias("_first")).select("question", "_first.*")


class LookupAlerts:
    """Alerts for ``lookups`` on deliveries that arrive in ``landed_at`` order.

    The lookups are those known when the stream first starts: a lookup added later can't
    be compared with deliveries taken in before. Each micro-batch writes under its own
    number, so one repeated after a stop replaces its alerts and none is sent twice."""

    def __init__(self, spark: SparkSession, lookups: DataFrame, punct: Column, target: str, checkpoint: str):
        self.spark, self.punct, self.checkpoint = spark, punct, checkpoint
        self.settled = ChangeLog(spark, f"{target}/settled", ["question"])
        self.sent = ChangeLog(spark, f"{target}/alerts", ["lookup_id"])
        requests = requests_of(terms_of_lookups(lookups, punct), lookups)
        question = F.sha2(F.to_json(F.struct("terms", "shelf_id")), 256)
        asked_at = lookups.select("lookup_id", "asked_at")
        self.requests = stored(requests.withColumn("question", question).join(asked_at, "lookup_id"), "requests")

    def _apply(self, batch: DataFrame, number: int) -> None:
        questions = self.requests.select("question", "terms", "shelf_id").dropDuplicates(["question"])
        before = self.settled.entries(before=number)
        if before is not None:
            questions = questions.join(before, "question", "left_anti")
        readable = batch.filter(F.col("content").isNotNull() & ~hidden_name("file_path"))
        terms = distinct_keyword_terms(readable, self.punct, "content")
        numbered = terms.select(F.monotonically_increasing_id().alias("delivery"), "file_path", "landed_at", "shelf_id", "terms")
        self.settled.write(first_answers(questions, stored(numbered, "deliveries")), number)
        settled = self.settled.entries()
        if settled is not None:
            answered = settled.filter(F.col("batch_id") == number).drop("batch_id").join(self.requests, "question")
            self.sent.write(answered.filter("landed_at > asked_at").select("lookup_id", "file_path", "landed_at"), number)

    def run(self, deliveries: DataFrame) -> None:
        """Take in all deliveries that have arrived, then stop."""
        query = deliveries.writeStream.foreachBatch(self._apply).option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()

    def alerts(self) -> DataFrame:
        """All alerts so far. Columns: lookup_id, file_path, landed_at."""
        rows = self.sent.entries()
        if rows is None:
            return self.spark.createDataFrame([], "lookup_id long, file_path string, landed_at timestamp")
        return rows.drop("batch_id")
