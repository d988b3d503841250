"""Session helpers: building a session and finding the shared scratch folder.

Jobs that write intermediate tables, streaming checkpoints or sink output put
them under the folder the cluster names in ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "chargewise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for this application's checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session
    without it gets a new temporary folder, which is also registered as the
    checkpoint folder so ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; cluster jobs need a shared folder for "
                "checkpoints and intermediate tables")
        configured = tempfile.mkdtemp(prefix="chargewise-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path under the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in shared storage, in place of one that is there."""
    files, place = in_file_system(spark, path)
    out = files.create(place, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def in_file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place
