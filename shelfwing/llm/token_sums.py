"""Counts tokens across a corpus and sums per-token values from a lookup table for each document.

Neither the table nor any count is capped. The most frequent tokens, up to a byte budget, are shipped to the
tasks that read the texts. The rest are looked up with a join, which is then free of hot keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, monotonically_increasing_id

from shelfwing.llm.batches import (
    list_array,
    list_offsets,
    map_text_batches,
    segment_sums,
    iter_text_chunks,
)
from shelfwing.workspace import write_scratch

TokenizeFunction = Callable[[pa.Array], pa.ListArray]

COMMON_BYTES = 12 * 1024**2
COUNTS_PER_TASK = 500_000


def count_tokens(
    texts: DataFrame, tokenize: TokenizeFunction, token_type: str
) -> DataFrame:
    """Count each ``token`` in ``text``, over all rows (``n_all``) and over rows where ``train`` is true (``n``)."""

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(counts)
            .group_by("token", use_threads=False)
            .aggregate([("n", "sum"), ("n_all", "sum")])
        )
        return pa.table(
            {"token": sums["token"], "n": sums["n_sum"], "n_all": sums["n_all_sum"]}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_text_chunks(batches):
            for weight, mask in ((1, chunk["train"]), (0, pc.invert(chunk["train"]))):
                tokens, counts = pc.value_counts(
                    tokenize(chunk["text"].filter(mask)).flatten()
                ).flatten()
                buffer.append(
                    pa.table(
                        {
                            "token": tokens,
                            "n": pc.multiply(counts, weight),
                            "n_all": counts,
                        }
                    )
                )
            if sum(map(len, buffer)) > 2 * COUNTS_PER_TASK:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > COUNTS_PER_TASK:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_df = map_text_batches(
        texts.select("text", "train"),
        count_partition,
        f"token {token_type}, n bigint, n_all bigint",
    )
    return write_scratch(
        partial_df.groupBy("token").agg(
            F.sum("n").alias("n"), F.sum("n_all").alias("n_all")
        )
    )


@dataclass(frozen=True)
class TokenValues:
    """A materialized ``table`` of ``token``, ``n_all`` and double value columns, covering every token from ``tokenize``."""

    tokenize: TokenizeFunction
    table: DataFrame

    @property
    def names(self) -> list[str]:
        """The names of the value columns to sum."""
        return [name for name in self.table.columns if name not in ("token", "n_all")]

    def commonest(self, max_bytes: int) -> pa.Table:
        """Collect the most frequent tokens, using the lowest count threshold that keeps them within ``max_bytes``."""
        token_bytes_expr = (
            "octet_length(token) + 4"
            if dict(self.table.dtypes)["token"] == "string"
            else "8"
        )
        binned_df = self.table.withColumn("band", expr("floor(4 * log2(n_all))"))
        band_sizes = (
            binned_df.groupBy("band")
            .agg(expr(f"sum({token_bytes_expr} + {8 * len(self.names)})"))
            .collect()
        )
        top_bands = [
            band
            for band, _ in band_sizes
            if sum(size for other, size in band_sizes if other >= band) <= max_bytes
        ]
        return (
            binned_df.filter(col("band").isin(top_bands))
            .select("token", *self.names)
            .toArrow()
        )


def _sum_common_tokens(tokens: pa.ListArray, lookup: pa.Table) -> list:
    """Return each value column summed over each list's common tokens, followed by an array of the remaining tokens."""
    flat_tokens = tokens.flatten()
    offsets = list_offsets(tokens)
    lookup_indices = (
        pc.index_in(flat_tokens, lookup["token"]).fill_null(len(lookup)).to_numpy()
    )
    rare_positions = np.flatnonzero(lookup_indices == len(lookup))
    sums = [
        segment_sums(np.append(values.to_numpy(), 0.0)[lookup_indices], offsets)
        for values in lookup.columns[1:]
    ]
    return [
        *sums,
        list_array(
            flat_tokens.take(rare_positions), np.searchsorted(rare_positions, offsets)
        ),
    ]


def sum_token_values(
    texts: DataFrame, models: list[TokenValues], max_lookup_bytes: int = COMMON_BYTES
) -> DataFrame:
    """Return every row of ``texts`` with ``text`` replaced by the sum of each value column over its tokens."""
    passthrough_df = texts.drop("text")
    lookups = [(model.tokenize, model.commonest(max_lookup_bytes)) for model in models]
    fields = dict(passthrough_df.dtypes)
    for i, model in enumerate(models):
        fields |= dict.fromkeys(model.names, "double") | {
            f"rare_{i}": f"array<{dict(model.table.dtypes)['token']}>"
        }

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sums = [
                column
                for tokenize, lookup in lookups
                for column in _sum_common_tokens(tokenize(chunk["text"]), lookup)
            ]
            yield pa.record_batch(
                [*chunk.drop_columns("text").columns, *sums], names=list(fields)
            )

    partial_df = map_text_batches(
        texts,
        sum_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in fields.items()),
    )
    partial_df = joined_df = write_scratch(
        partial_df.withColumn("row", monotonically_increasing_id())
    )
    for i, model in enumerate(models):
        # Force a sort-merge join: Spark underestimates the size of exploded DataFrames and might broadcast this one.
        rare_df = (
            partial_df.select("row", explode(f"rare_{i}").alias("token"))
            .hint("merge")
            .join(model.table, "token")
        )
        rare_sums_df = rare_df.groupBy("row").agg(
            *(F.sum(name).alias(f"rest_{name}") for name in model.names)
        )
        joined_df = joined_df.join(rare_sums_df, "row", "left")
    total_exprs = [
        f"{name} + coalesce(rest_{name}, 0) AS {name}"
        for model in models
        for name in model.names
    ]
    return joined_df.selectExpr(*passthrough_df.columns, *total_exprs)
