"""Keep the current panel up to date from a stream of deliveries, by upsert.

Deliveries arrive as Parquet files in any order and batch size.  Each
micro-batch upserts a target table keyed by index_id: a stored row is
replaced only by a copy with a later ``delivered_at``, so repeats and stale
copies change nothing and late rows (even years late) are applied like any
other; there is no watermark or cut-off.

The target is copy-on-write in parts: an observation's part follows from a
hash of its index_id alone, so its stored copy is found there even when a
revision moves it to another year.  Each batch becomes a new version ``v`` of
the table: the merged rows of every part it touches go to a fresh folder
``data/version=v/attempt=<id>/part=p``, then a manifest
``manifest/version=v/attempt=<id>`` names, for every part, the folder holding
its current rows.  Readers follow the newest manifest.  Versions count on from
the newest one whatever number Structured Streaming gives a batch, and
merging rows a second time changes nothing.  So a batch replayed after a
crash, or a whole source replayed because the checkpoint was lost, neither
loses a row nor applies one twice, and no file is overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import schema as S
from panelforge.sources.panel import normalize

MANIFEST_SCHEMA = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("parts", T.IntegerType()), T.StructField("path", T.StringType())])
# The manifest table as read back, with its partition columns.
MANIFEST_READ_SCHEMA = T.StructType(
    MANIFEST_SCHEMA.fields + [T.StructField("version", T.LongType()), T.StructField("attempt", T.StringType())]
)


# Enough that a small batch leaves most of a table alone, few enough that parts are no tiny files.
PARTS = 64


class UpsertTarget:
    """A panel table keyed by index_id, stored in parts with versioned manifests.

    ``parts`` counts for a new table, which keeps its number for life.  Choose
    it so that one part holds at most some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark = spark
        self.root = root
        self.parts = parts
        self.data_root = os.path.join(root, "data")
        self.manifest_root = os.path.join(root, "manifest")

    def _manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_READ_SCHEMA).parquet(self.manifest_root)
        except Exception as err:  # the folder does not exist before the first batch
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def newest(self) -> tuple[int, int, dict[int, str]]:
        """The newest version, its number of parts and {part: folder of its current rows}; version -1 before the first."""
        manifests = self._manifests()
        latest = None if manifests is None else manifests.agg(F.max(F.struct("version", "attempt"))).first()[0]
        if latest is None:
            return -1, self.parts, {}
        rows = manifests.filter((F.col("version") == latest["version"]) & (F.col("attempt") == latest["attempt"])).collect()
        return latest["version"], rows[0]["parts"], {r["part"]: r["path"] for r in rows}

    def _read_parts(self, paths: list[str]) -> DataFrame:
        schema = T.StructType(panel_fields())
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The current target table (empty before the first batch)."""
        return self._read_parts(list(self.newest()[2].values()))

    def merge(self, batch: DataFrame) -> None:
        """Upsert one micro-batch of delivered rows (raw schema) into the target."""
        version, parts, base = self.newest()
        part = F.pmod(F.xxhash64(S.ROW_ID), F.lit(parts)).cast("int")
        rows = normalize(batch)
        touched = [r["part"] for r in rows.select(part.alias("part")).distinct().collect()]
        if not touched:
            return
        stored = self._read_parts([base[p] for p in touched if p in base])
        # One shuffle on the part serves both the choice of the latest copy and the files, one for each part.
        merged = latest_per_id(stored.unionByName(rows).withColumn("part", part).repartition("part"), "part")
        attempt = uuid.uuid4().hex
        out = os.path.join(self.data_root, f"version={version + 1}", f"attempt={attempt}")
        merged.write.mode("errorifexists").partitionBy("part").parquet(out)
        current = base | {p: os.path.join(out, f"part={p}") for p in touched}
        manifest = self.spark.createDataFrame([(p, parts, path) for p, path in sorted(current.items())], MANIFEST_SCHEMA)
        target = os.path.join(self.manifest_root, f"version={version + 1}", f"attempt={attempt}")
        manifest.coalesce(1).write.mode("errorifexists").parquet(target)


def panel_fields() -> list[T.StructField]:
    return [f for f in S.RAW_PANEL_SCHEMA.fields if f.name != "row_label"]


def latest_per_id(df: DataFrame, *within: str) -> DataFrame:
    """One row per index_id, the latest delivered; equal stamps are identical copies.

    ``within`` names columns that follow from index_id and by which rows already lie together.
    """
    w = Window.partitionBy(*within, S.ROW_ID).orderBy(F.col(S.STAMP).desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def start_upsert(
    spark: SparkSession,
    source: str,
    target_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming upsert from Parquet deliveries under ``source``; returns the query.

    ``source`` is a folder of delivery files or a glob pattern of them.

    Progress is recorded in ``checkpoint``: starting again with the same
    target and checkpoint resumes after the last committed batch.
    """
    reader = spark.readStream.schema(S.RAW_PANEL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    target = UpsertTarget(spark, target_root)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: target.merge(df)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def run_upsert(spark: SparkSession, source: str, target_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available under ``source`` and return the target table."""
    query = start_upsert(spark, source, target_root, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return UpsertTarget(spark, target_root).read()
