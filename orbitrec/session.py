"""Session-level helpers: the shared work folder and reliable lineage cuts.

Jobs that write intermediate tables (checkpoints, snapshots, stream state) put
them under the folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from the session.

    It is what ``spark.checkpoint.dir`` names. A session without that setting
    gets a fresh folder under ``/tmp`` of the default file system, which every
    executor reaches: the cluster's own, or the disk of a single machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        path = sc._jvm.org.apache.hadoop.fs.Path(f"/tmp/orbitrec-{uuid.uuid4().hex[:12]}")
        sc.setCheckpointDir(path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString())
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/orbitrec/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared folder and read it back.

    The result survives executor loss, and its plan no longer carries the
    lineage that produced it, so iterative jobs do not grow their plans. One
    write job computes the data once (an RDD checkpoint would compute it a
    second time to save it). Each call takes a new folder, so a table is never
    written over a path that its own lineage still reads.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._orbitrec_folder = path
    return out


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this process created with ``new_run_folder``.

    Only for folders a job made itself in the same run and no longer reads;
    never for paths that came from arguments, settings or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def written_path(df: DataFrame) -> str | None:
    """The folder a DataFrame read back by ``cut_lineage`` was written to."""
    return getattr(df, "_orbitrec_folder", None)


def small_step_session(spark: SparkSession, n_parts: int) -> SparkSession:
    """A second session of the same application, for many small steps in a row.

    Such a step takes less time to run than to plan. So shuffles have ``n_parts``
    partitions from the start and aren't planned anew after every stage. Generated
    methods stay within the 8,000 bytes that the JVM compiles, as long vector
    expressions otherwise run interpreted. The caller's own settings don't change,
    so jobs on full tables can run beside the steps.
    """
    steps = spark.newSession()
    steps.conf.set("spark.sql.adaptive.enabled", "false")
    steps.conf.set("spark.sql.shuffle.partitions", str(int(n_parts)))
    steps.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return steps
