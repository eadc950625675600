"""Score panel deliveries as they arrive with a model trained beforehand.

The trained model is a small table of its own, so scoring can run in another
session, long after training.  Scores are appended by Spark's file sink, which
records every batch beside the checkpoint's progress: a stop and restart
neither loses a delivery nor writes one twice.  Repeats are known by their keys,
kept in the checkpoint without time limit, because a copy may arrive years late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelforge import schema as S
from panelforge.plans.linear import LinearPredictor
from panelforge.sources.panel import normalize

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
INTERCEPT = "intercept"
SCORES = "index_id bigint, delivered_at timestamp, zone string, ev_share_pct double, predicted_share double"


def save_model(spark: SparkSession, model: LinearPredictor | None, path: str) -> None:
    """Write a model of log1p(share) into a new folder, one row per term; None, a model without training rows, has no rows."""
    terms = [] if model is None else [(INTERCEPT, float(model.intercept)), *((c, float(b)) for c, b in model.coefs.items())]
    spark.createDataFrame(terms, "term string, weight double").coalesce(1).write.mode("errorifexists").parquet(path)


def load_model(spark: SparkSession, path: str) -> LinearPredictor | None:
    weights = {row["term"]: row["weight"] for row in spark.read.schema("term string, weight double").parquet(path).collect()}
    return LinearPredictor(weights.pop(INTERCEPT), weights) if weights else None


def predicted_share(model: LinearPredictor | None) -> Column:
    """The share a model of its logarithm predicts; null if a feature is missing or there is no model."""
    if model is None:
        return F.lit(None).cast("double")
    complete = F.forall(F.array(*S.FEATURES), lambda value: value.isNotNull())
    return F.when(complete, F.expm1(model.column()))


def start_scoring(spark: SparkSession, source: str, model_path: str, scores: str, checkpoint: str, year: int, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score the deliveries of one year that are available under ``source``, a folder or glob pattern of Parquet files.

    Starting again with the same ``scores`` and ``checkpoint`` resumes after the last finished batch.
    """
    reader = spark.readStream.schema(S.RAW_PANEL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    wanted = normalize(reader.parquet(source).where(F.col(S.PERIOD) == year))
    scored = wanted.select(S.ROW_ID, S.STAMP, S.ENTITY, S.TARGET, predicted_share(load_model(spark, model_path)).alias("predicted_share"))
    writer = scored.dropDuplicates([S.ROW_ID, S.STAMP]).writeStream.format("parquet").option("path", scores).option("checkpointLocation", checkpoint)
    # A query takes its settings when it starts; keys in memory would outgrow the executors.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.outputMode("append").trigger(availableNow=True).start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def read_scores(spark: SparkSession, scores: str) -> DataFrame:
    return spark.read.schema(SCORES).parquet(scores)
