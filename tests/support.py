"""Helpers that build small inputs and compare results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfwing.plans.inputs import Indexer
from shelfwing.sources.corpus import to_corpus
from shelfwing.sources.tables import SCHEMAS, get_table_path
from tests.odd_tables import ARROW_SCHEMAS, make_input_table


def rows(df):
    """Collect a Spark DataFrame or Arrow table as a list of tuples."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, ignoring order and comparing doubles to nine digits."""
    actual = sorted(rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the schema and rows of ``sql`` run in DuckDB on the same tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.sql(sql)
        duckdb_to_spark = {
            "VARCHAR": "string",
            "INTEGER": "int",
            "TIMESTAMP": "timestamp_ntz",
        }
        spark_types = [
            duckdb_to_spark.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, spark_types))
        assert_rows(df, result.fetchall())


def read_table_rows(data_dir, table_name):
    """Read an input table as a list of dicts, without using Spark."""
    return pq.read_table(
        get_table_path(data_dir, table_name), columns=ARROW_SCHEMAS[table_name].names
    ).to_pylist()


def make_input_df(spark, table_name, records):
    """Build a DataFrame from tuples, using the schema of the named input table."""
    return spark.createDataFrame(
        make_input_table(table_name, records), SCHEMAS[table_name]
    )


def make_corpus(spark, texts):
    """Build a corpus from a dict mapping file paths to text."""
    return to_corpus(make_input_df(spark, "book_files", texts.items()))


def make_indexer(spark, words, stop_words=(), stop_mode="first_per_line"):
    """Build an ``Indexer`` from a list of vocabulary words."""
    vocabulary_df = spark.createDataFrame(
        pa.table({"word": pa.array(words, pa.string())})
    )
    return Indexer(vocabulary_df, stop_words, stop_mode)


def write_files(base_dir, contents):
    """Write files under ``base_dir`` from a dict mapping relative paths to bytes."""
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)


def list_data_files(output_dir):
    """Recursively list the part files in a Spark output directory."""
    return sorted(Path(output_dir).rglob("part-*"))


def read_output_lines(output_dir):
    """Read the lines of all text part files in a Spark output directory, in file order."""
    return [
        line
        for path in list_data_files(output_dir)
        for line in path.read_text().split("\n")[:-1]
    ]


def get_scan_metrics(df):
    """Execute ``df`` and return the number of rows and files read by its Parquet scans."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    n_rows = 0
    n_files = 0
    nodes = [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith("Scan parquet"):
            n_rows += node.metrics().apply("numOutputRows").value()
            n_files += node.metrics().apply("numFiles").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return n_rows, n_files


def get_physical_plan(df):
    """Return the physical plan of ``df`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
