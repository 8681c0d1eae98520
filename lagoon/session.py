"""Session helpers: table loading and the shared working folder.

Jobs that write (lake zones, published folders, cut lineage) put their files
under the folder the cluster names in ``spark.checkpoint.dir``, which is
shared by every executor. Nothing here falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from the SparkContext if a folder was set there, else from the
    ``spark.checkpoint.dir`` setting. A session that names neither uses a
    ``_checkpoints`` folder inside the SQL warehouse, which a cluster keeps
    on its shared file system as well.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(configured)
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lagoon/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame over it.

    Used where a long plan would otherwise be recomputed by several actions.
    Reliable checkpoints survive the loss of the executors that made them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

