"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster may override any of them.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = 8, shuffle_partitions: int = 8, app_name: str = "storepulse",
                  **conf: str) -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reports, stream checkpoints and stream tables default to folders below
    it.  When the setting is absent on a local session (development, tests),
    a fresh folder is made and set as the checkpoint folder; on a cluster
    its absence is an error, since a machine-local folder would not be
    shared by the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by the cluster, "
            "or pass output folders explicitly")
    folder = tempfile.mkdtemp(prefix="storepulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")
