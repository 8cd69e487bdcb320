"""Spark session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tonnecast",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed joins split at run time; the session time zone is pinned to UTC so
    that naive timestamps never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               # Model fits run one per task; a multi-threaded BLAS in every task would oversubscribe cores.
               .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
               .config("spark.executorEnv.OMP_NUM_THREADS", "1")
               .config("spark.executorEnv.MKL_NUM_THREADS", "1"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, str(value))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their durable intermediate tables, stream checkpoints and
    watermarks below it, so they must survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that every executor can reach")
        # A single-machine session may use a local scratch folder of its own.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tonnecast-"))
        root = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder under the checkpoint root for job ``name``.

    With ``run_id`` None a fresh id is used, giving each run its own folder.
    """
    return f"{checkpoint_root(spark)}/tonnecast/{name}/{run_id or uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return the reloaded frame.

    Used after expensive grouped fits so that a lost executor never forces
    the fits to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
