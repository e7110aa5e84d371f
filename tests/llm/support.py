"""Test data builders for the training-data operators. All texts are synthetic."""

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwing.llm.queries import SCHEMAS
from shelfwing.sources.tables import get_table_path
from tests.support import assert_rows

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc_key",
    "score",
    "spans",
    "line_nos",
    "removed_lines",
    "node",
    "row",
    "ids",
    "part",
    "toxic",
    "a.b",
)


def make_arrow_table(schema, records):
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )


def make_table_df(spark, name, records):
    """Build a DataFrame with the schema of table ``name``, followed by any missing ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(make_arrow_table(SCHEMAS[name], records)).repartition(3)
    return df.withColumns(
        {
            column: lit("extra")
            for column in CONFLICTING_COLUMNS
            if column not in df.columns
        }
    )


def write_tables(data_dir, **tables):
    """Write lists of tuples as Parquet tables and return their directory."""
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), get_table_path(data_dir, name)
        )
    return str(data_dir)


def read_table_tuples(data_dir, name):
    """Read a table as tuples without using Spark."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    return [
        tuple(row.values())
        for row in pq.read_table(
            get_table_path(data_dir, name), columns=columns
        ).to_pylist()
    ]


def make_random_text(seed, n_words):
    """Generate a text of random synthetic words with few repeats."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu an el in or um".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def assert_leading_columns_match_sql(df, sql, data_dir):
    """Assert that the leading columns of ``df`` match the DuckDB query result in names, types and rows."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in SCHEMAS:
            conn.read_parquet(get_table_path(data_dir, name)).create_view(name)
        result = conn.sql(sql)
        spark_types = [
            {"VARCHAR": "string", "INTEGER": "int"}.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        assert df.dtypes[: len(spark_types)] == list(zip(result.columns, spark_types))
        assert_rows(df.select(result.columns), result.fetchall())
