"""Spark session helpers: building a session, the shared work folder, materialising."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let a join reuse a partitioning on a subset of its keys (player-game rows are
    # hashed by player once, then de-duplicated, joined and windowed in place).
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "matchform",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode, where every task
    sees the same disk, a fresh temporary folder is used when it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="matchform-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/matchform-work/{purpose}-{uuid.uuid4().hex[:12]}"
    local = _strip_scheme(path)
    if local.startswith("/"):
        os.makedirs(local, exist_ok=True)
    return path


_SUBSET_JOINS = "spark.sql.requireAllClusterKeysForCoPartition"
_TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: Shuffled data of one task, compressed. Spark's default of 64 MB holds so many player rows, which shrink to
#: a tenth, that a task which sorts them several times over has to spill.
SORTED_IN_MEMORY = "16m"


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Within the block, joins leave rows where they are if some of the join's keys already partition them.

    By default Spark shuffles both sides again, by all keys, and once more for what follows. Unless the
    session has a task size of its own, tasks are also kept small enough to sort their rows in memory.
    The session's own settings are back afterwards.
    """
    before, sized = spark.conf.get(_SUBSET_JOINS), spark.conf.get(_TASK_SIZE, None) is not None
    spark.conf.set(_SUBSET_JOINS, "false")
    if not sized:
        spark.conf.set(_TASK_SIZE, SORTED_IN_MEMORY)
    try:
        yield
    finally:
        spark.conf.set(_SUBSET_JOINS, before)
        if not sized:
            spark.conf.unset(_TASK_SIZE)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where several branches of a plan read the same derived frame, so that
    it is neither recomputed nor lost with an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest dimension table (in rows) that joins ship whole to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked, so the join falls back to a shuffle (sort-merge) join.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
