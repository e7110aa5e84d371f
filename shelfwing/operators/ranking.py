"""Row numbering and top-k selection without sorting a whole table in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, spark_partition_id

from shelfwing.workspace import checkpoint


def with_ordinal(
    frame: DataFrame,
    order: Sequence[str],
    output_column: str,
    salt_column: str | None = None,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, int]:
    """Add a global zero-based row number by ``order``, and return the result with its row count.

    The rows are range-partitioned, sorted and materialized, so partitions cannot change on a task retry.
    Partition sizes then convert local positions to global ones. Ties get consecutive numbers. If many rows
    can tie, pass a ``salt_column`` to spread them across partitions; it is dropped from the result.
    """
    salt_columns = [salt_column] if salt_column else []
    partitioned = (
        frame.repartitionByRange(*order, *salt_columns)
        .drop(*salt_columns)
        .sortWithinPartitions(*order)
    )
    materialized = materialize(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        materialized.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    row_count = 0
    for partition_id, size, first_id in sorted(partition_stats):
        offsets[partition_id] = row_count - first_id
        row_count += size
    ordinal = expr(f"_serial + {bigint_array_sql(offsets)}[_range]")
    return (
        materialized.withColumn(output_column, ordinal).drop("_range", "_serial"),
        row_count,
    )


def bigint_array_sql(values: Sequence[int]) -> str:
    """Return SQL for a constant ``array<bigint>``, using a single literal regardless of its length."""
    return f"CAST(split('{' '.join(map(str, values))}', ' ') AS array<bigint>)"


def select_top_k(frame: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order``, with a one-based ``rank``. Each task keeps only ``k`` rows."""
    top_rows = frame.orderBy(*order).limit(k)
    # The k rows are already in one partition, so this window needs no shuffle.
    return top_rows.withColumn(
        "rank",
        row_number().over(Window.partitionBy(spark_partition_id()).orderBy(*order)),
    )


def top_per_group(
    frame: DataFrame, group: str | list[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based ``rank``.

    Spark also applies the limit before the shuffle, so large groups are pruned on the map side.
    """
    rank = row_number().over(Window.partitionBy(group).orderBy(*order))
    return frame.withColumn("rank", rank).filter(col("rank") <= k)
