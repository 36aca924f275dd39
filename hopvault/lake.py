"""Where the lake lives, and how its tables are written and read back.

Every job takes an explicit ``lake_root``. When none is given, the root is
taken from the session: the ``hopvault.lake.root`` setting, else a folder
under the cluster's shared checkpoint directory (``spark.checkpoint.dir``).
Tables are plain Parquet folders; a job replaces a table with a static
overwrite so a rerun never leaves stale files behind.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_SETTING = "hopvault.lake.root"
CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none, a folder under the SQL warehouse is used and
    registered, so ``DataFrame.checkpoint`` works; a cluster should set
    ``spark.checkpoint.dir`` to shared storage.
    """
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    current = spark.sparkContext.getCheckpointDir()
    if current is not None:
        return configured or current
    if configured is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_hopvault_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where one parsed input feeds several branches of a job (checks and
    the diff that follows them), so the landed text is scanned and parsed
    once; it also cuts the lineage, so a lost executor recomputes nothing
    upstream of this point.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def lake_root(spark: SparkSession, root: str | None = None) -> str:
    """The lake root to use: the argument, the session setting, or a folder
    under the shared checkpoint directory."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(LAKE_ROOT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/hopvault-lake"


def source_id(source_dir: str) -> str:
    """A stable name for a source folder, so jobs over different sources
    never share stored state."""
    return hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]


def job_root(spark: SparkSession, job: str, root: str | None = None, **params: object) -> str:
    """The folder a job writes to: a stable one for the job and its parameters
    under the lake root, so a rerun replaces exactly the tables of the earlier
    run with the same parameters. A ``root`` given by the caller holds one job's
    tables of one source, so only the other parameters are added to it."""
    if root:
        params.pop("source", None)
    parts = [root.rstrip("/")] if root else [lake_root(spark), job]
    for key in sorted(params):
        value = params[key]
        text = value.isoformat() if isinstance(value, dt.date) else str(value)
        parts.append(f"{key}={text}")
    return "/".join(parts)


def clustered_for(df: DataFrame, partition_by: tuple[str, ...], order_by: tuple[str, ...]) -> DataFrame:
    """Range-partition rows by the partition columns and a finer key before a
    partitioned write: each task then writes one or two partition folders
    instead of one small file per folder, and a dominant partition value is
    spread over as many tasks as its share of the rows (the ranges are cut
    from a sample), so no task writes all of it."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *partition_by, *order_by)


def write_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = (), order_by: tuple[str, ...] = ()
) -> None:
    """Replace the table at ``path`` (static overwrite: every old partition goes)."""
    if partition_by and order_by:
        df = clustered_for(df, partition_by, order_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
