"""Session helpers: a configured SparkSession and the shared output folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_CONF = "clinreg.output.dir"


def build_session(master: str | None = None, app: str = "clinreg", shuffle_partitions: int | None = None) -> SparkSession:
    """A SparkSession with the settings this library is designed for.

    AQE re-plans shuffles at run time (coalescing small partitions, splitting skewed
    join partitions); the session time zone is UTC so timestamps read the same on every host.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables (reports, model stores, quarantines, checkpoints).

    Uses the `clinreg.output.dir` setting when present, else a `clinreg` folder inside the
    cluster's `spark.checkpoint.dir`. Either must name storage that every executor can reach.
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return base.rstrip("/") + "/clinreg"


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output folder of one job over one source folder.

    Jobs over different sources never share tables: the folder carries a short digest of
    the source path. A URI is taken as it is; only a plain path depends on the working folder.
    """
    source = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{tag}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point `SparkContext.checkpoint` at the output root when the cluster names no folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(output_root(spark) + "/checkpoints")
