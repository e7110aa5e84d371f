"""Checkpoints and scratch storage that survive executor loss, plus size checks for small datasets."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, inline, lit
from pyspark.sql.types import DoubleType, IntegralType

from shelfwing.sources.files import get_fs_and_path

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024

# The Parquet v2 writer delta-encodes integers, so ascending values take only a few bits each.
# Use it for numeric data only: Spark 4.1 reads v2 strings back corrupted unless they are compressed.
NUMERIC_PARQUET_OPTIONS = {"parquet.writer.version": "v2"}

_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"
_RUN_FOLDER = f"shelfwing-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder,
    which is removed when the program ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="shelfwing-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{name}-{uuid.uuid4().hex[:12]}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory. DataFrames that read from it become invalid."""
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir is not None:
        file_system, scratch_dir = get_fs_and_path(
            spark, f"{checkpoint_dir}/{_RUN_FOLDER}"
        )
        file_system.delete(scratch_dir, True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it can be reused without recomputation."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_scratch(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet: more startup cost than ``checkpoint``, but columnar and of known size."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    all_numeric = all(
        isinstance(field.dataType, (IntegralType, DoubleType)) for field in frame.schema
    )
    frame.write.options(
        **NUMERIC_PARQUET_OPTIONS | {"compression": "zstd"} if all_numeric else {}
    ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Return a new session with the current config of ``spark`` plus ``overrides``. Later changes are not shared."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | dict(overrides)).items():
        if inherited_conf.get(name) != value and (
            session.conf.isModifiable(name) or not name.startswith("spark.")
        ):
            session.conf.set(name, value)
    return session


def create_numeric_session(spark: SparkSession) -> SparkSession:
    """Create a session that writes large numeric results with ``NUMERIC_PARQUET_OPTIONS`` and Zstandard.

    These are only defaults: a codec or writer version set on ``spark`` or on a writer takes precedence. If ``spark``
    writes uncompressed files, it is returned unchanged, since string columns may still be added to a result.
    """
    current_conf = {
        name.removeprefix("spark.hadoop."): value
        for name, value in spark.conf.getAll.items()
    }
    if current_conf.get(_PARQUET_CODEC_KEY, "").lower() in ("none", "uncompressed"):
        return spark
    defaults = NUMERIC_PARQUET_OPTIONS | {_PARQUET_CODEC_KEY: "zstd"}
    return clone_session(
        spark,
        {name: value for name, value in defaults.items() if name not in current_conf},
    )


def get_parallelism(frame: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's session."""
    return frame.sparkSession.sparkContext.defaultParallelism


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan with more partitions than cores is returned unchanged, which avoids shuffling a
    large input.
    """
    n_cores = get_parallelism(scan)
    return scan.repartition(n_cores) if scan.rdd.getNumPartitions() <= n_cores else scan


def broadcast_if_small(
    frame: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``frame`` is at most ``limit`` bytes; otherwise joins shuffle it."""
    size_bytes = (
        frame.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    return broadcast(frame) if size_bytes <= limit else frame


def collect_values(frame: DataFrame, limit: int, description: str) -> list:
    """Collect a single-column DataFrame of settings or model labels, raising if it has more than ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"at most {limit:,} {description} are supported")
    return [row[0] for row in rows]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
