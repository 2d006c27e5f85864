"""Session helpers shared by the command line, the jobs and the tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe casts are written with try_cast,
# report files are decoded from the Windows-31J (cp932) charset, and
# undecodable bytes become U+FFFD so that such files can be sent to rejects.
JOB_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs need to an existing session."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "laneform",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a session with adaptive execution on and the job settings applied."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stores written by the jobs and lineage cuts live below it, so that a lost
    executor never takes job state with it.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        # A single-machine session has no cluster storage to name; give it a
        # scratch folder of its own, as tests do.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-ckpt-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/laneform/{name}/{uuid.uuid4().hex}"
