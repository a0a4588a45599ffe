"""Session settings suited to these jobs, and the shared scratch location.

The library never invents a machine-local temporary folder: intermediate
tables, stream checkpoints and lineage cuts go under the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes (broadcasting only what turns out to be
# small), and splits skewed join partitions (vehicle 0, expressway 0).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Window state (radar id lists in particular) can grow large on a busy
    # road; RocksDB keeps it off the JVM heap and checkpoints only changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "roadwatch", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).

    Raises when neither is set: a job must not fall back to a folder that
    only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's use."""
    return f"{checkpoint_root(spark)}/roadwatch-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return the stored copy.

    For an intermediate result that several branches of one query read:
    Spark would otherwise recompute it per branch whenever column pruning
    makes the branches differ.  The copy is reliable (survives executor
    loss) and cuts the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, purpose: str):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    For results that several branches read.  A stored table survives lost
    executors, and its known size lets Spark choose joins by it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
