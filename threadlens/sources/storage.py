"""Where jobs put checkpoints, stream state and written tables.

Everything goes below the shared folder named by ``spark.checkpoint.dir`` so that
executors on any host can read what another host wrote, and so a lost executor
never takes job state with it.  A session without that setting is only accepted
in local mode, where a fresh temporary folder is named as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get(_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage for "
                "checkpoints and job outputs"
            )
        root = tempfile.mkdtemp(prefix="threadlens-checkpoints-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/threadlens/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: it needs the shared folder set."""
    checkpoint_root(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    The result reads the checkpoint files, which survive the loss of any
    executor, and later stages never recompute the plan that produced them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the job ``name`` and read it back.

    This cuts lineage like ``materialize``. The planner also knows the size of the files, so it
    broadcasts what is small and shuffles the rest.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists in the file system that it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
