"""Spark session settings and shared storage locations.

The library never picks a machine-local folder on its own: lineage is cut
with ``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir`` (read from the running session).  Callers that run
without such a setting (unit tests, a laptop) pass one explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, the skew-join split handles the
# hot product / hot bill keys, and broadcasts stay below a fixed bound.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoints written by the iterative jobs are removed by Spark once the
    # data they hold is no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Changed keys sent whole to every task: about 64 MB of invoice numbers.
MOST_SENT = 1_000_000


def build_session(master: str = "local[*]", app_name: str = "tyrebook",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``checkpoint_dir`` is only applied when the session names no
    ``spark.checkpoint.dir`` of its own (as on a laptop or in tests).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SCALE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if checkpoint_dir and not named and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster settings.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise a
    folder inside the session's warehouse location, which is shared storage
    on a cluster.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not named:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            named = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(named)
        found = spark.sparkContext.getCheckpointDir()
    return found


def shared_folder(spark: SparkSession, name: str) -> str:
    """A named folder next to the shared checkpoints, for job state and exports."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        # the folder set on the context holds one sub-folder per application
        base = shared_checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return base.rstrip("/") + "/" + name


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def few_rows(df: DataFrame, most: int = MOST_SENT) -> DataFrame:
    """``df`` computed once and, with up to ``most`` rows, sent whole to every task of a join.

    The stored table that it is joined to then stays in place.  With more
    rows both sides are shuffled.
    """
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= most else df
