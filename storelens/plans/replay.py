"""Judge again the messages that the entity streams rejected or dropped, and
keep what can be mended."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators import messages as M
from storelens.session import failures, new_workspace, run_concurrently
from storelens.sources.tables import Tables, spread


def judge_again(judged: DataFrame, topic: str) -> DataFrame:
    """The topic's lost messages of ``judged`` with ``cause``, ``outcome`` and
    the typed columns that the lenient rules give them.

    A mended record is a duplicate if a message that the stream accepted has
    its id, or an earlier mended one; page views are never duplicates."""
    spec = M.TOPICS[topic]
    judged = judged.where(F.col("topic") == topic)
    lost = judged.where("error is not null or null_id")
    causes = lost.select("message_id", F.when(F.col("error").isNotNull(), "dead_letter").otherwise("null_id").alias("cause"))
    again = M.classify(lost.select("message_id", "topic", "publish_time", "data"), topic,
                       M.OPTIONAL_IDS.get(topic, ()), lenient=True).join(causes, "message_id")
    passes = F.col("error").isNull() & ~F.col("null_id")
    again = again.withColumn("passes", passes).withColumn(
        "record_id", F.when(passes, F.col("entity_id" if spec.id_key else "session_id")))
    known = F.lit(False)
    if spec.id_key:
        accepted = judged.where("error is null and not null_id").select(
            F.col("entity_id").alias("record_id"), F.lit(True).alias("accepted")).distinct()
        order = Window.partitionBy("record_id").orderBy("publish_time", "message_id")
        again = (again.where("passes").withColumn("nth", F.row_number().over(order))
                 .unionByName(again.where("not passes").withColumn("nth", F.lit(1)))
                 .join(accepted, "record_id", "left"))
        known = F.col("accepted").isNotNull() | (F.col("nth") > 1)
    return again.withColumn("outcome", F.when(~F.col("passes"), "lost").when(known, "duplicate").otherwise("recovered"))


def recover_lost_messages(messages: DataFrame, root: str) -> DataFrame:
    """One row per lost message with its cause and what became of it.

    Recovered rows are appended to ``<root>/<topic>_recovered``, which extends
    the topic's stream table.  Messages that stand there already are not
    appended again."""
    spark, work = messages.sparkSession, new_workspace(messages.sparkSession, "replay")
    judged = M.distinct_messages(M.judge(messages).withColumn(
        "data", F.when(F.col("error").isNotNull() | F.col("null_id"), F.col("data"))))
    judged.write.parquet(f"{work}/judged")

    def replay(topic: str):
        def job() -> DataFrame:
            again = judge_again(spark.read.schema(judged.schema).parquet(f"{work}/judged"), topic)
            again.write.parquet(f"{work}/{topic}")
            again = spark.read.schema(again.schema).parquet(f"{work}/{topic}")
            rows = M.with_metadata(again.where("outcome = 'recovered'").select("message_id", *M.TOPICS[topic].columns))
            table = f"{root}/{topic}_recovered"
            rows.limit(0).write.mode("append").parquet(table)  # so that there is a table to read
            present = spark.read.schema(rows.schema).parquet(table).select("message_id")
            rows.join(present, "message_id", "left_anti").write.mode("append").parquet(table)
            return again.select("message_id", "topic", "cause", "outcome", "record_id")
        return job

    outcomes = run_concurrently({topic: replay(topic) for topic in M.TOPICS})
    if failures(outcomes):
        raise RuntimeError(f"replay failed: {failures(outcomes)}")
    return reduce(DataFrame.unionByName, outcomes.values())


def run_recover_lost_messages(spark, folder):
    """Replay every lost message of the bus."""
    return recover_lost_messages(spread(Tables(spark, folder).bus_messages), new_workspace(spark, "replay"))
