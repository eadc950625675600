"""Session settings and the shared folders jobs write to.

Jobs that persist results write below one output root.  The root is the
session setting ``spark.panelforge.output.dir`` when present, otherwise a folder
under the cluster's ``spark.checkpoint.dir``.  On a local session without a
checkpoint folder a private temporary one is made, which is what tests and
single-machine runs need; a cluster session must name a shared folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "spark.panelforge.output.dir"

# Folders written by cut_lineage in this process, by the frame that reads them.
_STAGES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Settings every job relies on: UTC stamps and adaptive execution, which
# re-plans joins by their measured sizes and splits skewed partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelforge") -> SparkSession:
    """A local session with the library's defaults, for tests and one-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="panelforge-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_SETTING, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "panelforge-output")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job; runs never overwrite each other."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    The result has a plan of one scan: later steps neither re-plan nor
    recompute what came before, and a lost executor recovers from the
    written files.  Unlike ``checkpoint()`` the rows are computed once.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    path = os.path.join(base, "panelforge-stages", f"{label}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    stage = spark.read.schema(df.schema).parquet(path)
    _STAGES[stage] = path
    return stage


def discard_stage(stage: DataFrame) -> None:
    """Delete the files behind a frame that cut_lineage returned, once nothing reads them any more.

    Frames from elsewhere are left alone.
    """
    path = _STAGES.pop(stage, None)
    if path is not None:
        spark = stage.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
