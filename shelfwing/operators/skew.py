"""Joins and aggregations for skewed data, where one key may account for a large share of all rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from shelfwing.workspace import broadcast_if_small, checkpoint, get_parallelism

ROWS_PER_SALT_BUCKET = 1024
PAIRS_PER_TASK = 5_000_000
MAX_TASKS = 200_000


def join_lookup_table(
    frame: DataFrame, lookup_table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``frame``, which may have hot keys, to a derived ``lookup_table`` with few rows per key.

    The lookup table is checkpointed, then broadcast if it is small. Otherwise the checkpoint leaves a plain
    shuffle on both sides, the only plan shape in which adaptive execution splits a hot key across tasks.
    """
    return frame.join(broadcast_if_small(checkpoint(lookup_table)), list(on), how)


def with_salt_buckets(
    frame: DataFrame, key: Sequence[str], hash_column: str, limit: int
) -> DataFrame:
    """Add ``n_parts`` and ``part``, which split each key's rows into salt buckets of at most about ``limit`` rows.

    A row's bucket is determined by hashing ``hash_column``. ``frame`` is read twice.
    """
    bucket_counts = frame.groupBy(*key).agg(
        expr(f"int(ceil(count(*) / {limit}))").alias("n_parts")
    )
    hot_keys = checkpoint(bucket_counts.filter("n_parts > 1"))
    if hot_keys.isEmpty():
        return frame.selectExpr("*", "1 AS n_parts", "0 AS part")
    with_bucket_counts = frame.join(
        broadcast_if_small(hot_keys), list(key), "left"
    ).fillna({"n_parts": 1})
    return with_bucket_counts.selectExpr(
        "*", f"int(pmod(xxhash64({hash_column}), n_parts)) AS part"
    )


def estimate_task_count(n_pairs: float | None, frame: DataFrame) -> int:
    """Estimate the number of tasks needed for ``n_pairs`` pairs, given the parallelism of ``frame``'s session."""
    return min(
        max(math.ceil((n_pairs or 0) / PAIRS_PER_TASK), get_parallelism(frame)),
        MAX_TASKS,
    )


def generate_salted_pairs(
    frame: DataFrame,
    key: Sequence[str],
    value_column: str,
    limit: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Generate each pair of a key's distinct ``value_column`` values once, with ``a`` sorting before ``b``.

    A key's values are split into salt buckets of about ``limit`` rows. Each bucket is paired with itself and with
    every later bucket, and the task count scales with the output size. ``frame`` is read twice.
    """
    grouped = with_salt_buckets(frame, key, value_column, limit).groupBy(
        *key, "part", "n_parts"
    )
    buckets = checkpoint(
        grouped.agg(sort_array(collect_list(value_column)).alias("members"))
    )
    n_tasks = estimate_task_count(
        buckets.selectExpr("sum(power(size(members), 2) * n_parts / 2)").first()[0],
        frame,
    )
    exploded = buckets.repartition(n_tasks, *key, "part").selectExpr(
        *key, "members", "posexplode(members) AS (place, a)"
    )
    same_bucket_pairs = exploded.selectExpr(
        *key, "a", "explode(slice(members, place + 2, size(members))) AS b"
    )

    join_keys = [*key, "earlier", "later"]
    earlier_buckets = buckets.filter("part < n_parts - 1").selectExpr(
        *key,
        "members",
        "part AS earlier",
        "explode(sequence(part + 1, n_parts - 1)) AS later",
    )
    later_buckets = buckets.filter("part > 0").selectExpr(
        *key,
        "members AS others",
        "explode(sequence(0, part - 1)) AS earlier",
        "part AS later",
    )
    joined = (
        earlier_buckets.repartition(n_tasks, *join_keys)
        .hint("merge")
        .join(later_buckets.repartition(n_tasks, *join_keys), join_keys)
    )
    cross_bucket_pairs = joined.selectExpr("*", "explode(members) AS one").selectExpr(
        "*", "explode(others) AS other"
    )
    return same_bucket_pairs.union(
        cross_bucket_pairs.selectExpr(*key, "least(one, other)", "greatest(one, other)")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    limit: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join two DataFrames in which a key may have many rows on both sides. Both sides are read twice.

    Each side of a key is split into salt buckets of about ``limit`` rows, and every left-right bucket pair
    gets its own join key. The task count scales with the output size rather than the input size.
    """

    def count_by_key(side: DataFrame, count_column: str) -> DataFrame:
        return side.groupBy(*key).agg(count("*").alias(count_column))

    key_counts = checkpoint(
        count_by_key(left, "_n_left").join(count_by_key(right, "_n_right"), list(key))
    )
    n_tasks = estimate_task_count(
        key_counts.selectExpr("sum(double(_n_left) * _n_right)").first()[0], left
    )
    hot_keys = broadcast_if_small(
        key_counts.filter(f"greatest(_n_left, _n_right) > {limit}")
    )
    salted_key = [*key, "_left", "_right"]

    def salt_and_replicate(
        side: DataFrame, own_salt: str, other_salt: str
    ) -> DataFrame:
        n_own_buckets, n_other_buckets = (
            expr(f"ceil(coalesce(_n{name}, 1) / {limit})")
            for name in (own_salt, other_salt)
        )
        replicated = side.join(hot_keys, list(key), "left").select(
            *side.columns,
            pmod(xxhash64(*side.columns), n_own_buckets).alias(own_salt),
            explode(sequence(lit(0), n_other_buckets - 1)).alias(other_salt),
        )
        return replicated.repartition(n_tasks, *salted_key)

    joined = (
        salt_and_replicate(left, "_left", "_right")
        .hint("merge")
        .join(salt_and_replicate(right, "_right", "_left"), salted_key)
    )
    return joined.drop("_left", "_right")
