"""Session helpers: a local session for tests and a shared work folder for job state."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

from ridegap.sources.files import delete_folder

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Bumped whenever the layout of saved job state changes, so old state is never resumed.
STATE_VERSION = "2"


def local_session(cores: int = 8, app: str = "ridegap") -> SparkSession:
    """A local session sized for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


_PRIVATE_ROOTS: dict[int, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for job state named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file-system folder that the driver and
    every executor reach. Only a local-mode session without it gets a private folder,
    so tests and single-machine runs work out of the box. The setting is read, never
    changed; Spark's checkpoint directory is set from it when not yet set.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder for job state"
            )
        if id(sc) not in _PRIVATE_ROOTS:
            _PRIVATE_ROOTS[id(sc)] = tempfile.mkdtemp(prefix="ridegap-ckpt-")
        root = _PRIVATE_ROOTS[id(sc)]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, job: str, *keys: str) -> str:
    """A folder for one job's state under the shared checkpoint folder.

    ``keys`` (typically the input paths) are hashed into the name, so the same job over
    the same inputs resumes from its own state and different inputs never mix.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    digest = hashlib.sha1("\x00".join([STATE_VERSION, *keys]).encode("utf-8")).hexdigest()[:16]
    return f"{root}/{job}/{digest}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it.

    Used for small, reused derived tables (the zone layer and its spatial index): later
    stages read the written rows instead of recomputing their lineage, and the files
    survive the loss of any executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_table(df):
    """As ``materialize``, but as a Parquet table: for large tables of which later passes
    read some columns or rows."""
    ensure_checkpoint_dir(df.sparkSession)
    path = f"{df.sparkSession.sparkContext.getCheckpointDir()}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_materialized(spark: SparkSession) -> None:
    """Delete what ``materialize`` wrote in this run; call it once results are written.

    Spark keeps each application's checkpoints in a new folder of their own inside the
    shared one. Only that folder goes; streaming state stays, so streams can resume.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        delete_folder(spark, folder)
