"""Dataset settings and the shared work area that jobs write into.

Jobs that write tables (archives, raw tables, staged tables, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
can reach. Only when the session leaves it unset, as in local tests, is a
fresh folder made and set as the checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dataset:
    """One API dataset: where its records come from and where they land."""

    dataset_key: str
    dataset_name: str
    raw_table: str
    key_column: str
    date_column: str
    drop_columns: tuple[str, ...]
    bulk_page_limit: int
    archive_prefix: str


def load_datasets(datasets: DataFrame) -> dict[str, Dataset]:
    """Read the dataset settings table, keyed by dataset name.

    The table holds one row per API dataset, so it is read to the driver as
    configuration.
    """
    rows = datasets.select(
        "dataset_key", "dataset_name", "raw_table", "key_column", "date_column",
        "drop_columns", "bulk_page_limit", "archive_prefix",
    ).collect()
    out = {}
    for r in rows:
        out[r.dataset_name] = Dataset(
            r.dataset_key, r.dataset_name, r.raw_table, r.key_column, r.date_column,
            tuple(r.drop_columns or ()), int(r.bulk_page_limit), r.archive_prefix,
        )
    return out


class CheckpointDirUnset(RuntimeError):
    """Raised on a cluster whose session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only in local mode when unset.

    On a cluster a folder on the driver's disk would be invisible to the
    executors, so an unset ``spark.checkpoint.dir`` is an error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise CheckpointDirUnset("set spark.checkpoint.dir to a folder on storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="crashlens-checkpoint-")
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/crashlens/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(base: str) -> str:
    """A catalog-safe table name that does not collide across runs."""
    return f"{base}_{uuid.uuid4().hex[:10]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the reliable checkpoint folder.

    Unlike a local checkpoint, the data survives the loss of the executor that
    computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def max_value(df: DataFrame, column: str):
    """Greatest non-NULL value of a column, read as one scalar (NULL if none)."""
    return df.agg(F.max(column).alias("m")).collect()[0]["m"]
