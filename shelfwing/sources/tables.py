"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwing.functions.postings import POSTINGS_TYPE
from shelfwing.sources import files
from shelfwing.workspace import collect_values

# The columns that the jobs use. Explicit schemas avoid an extra Spark job for schema inference.
SCHEMAS = {
    "flights": (
        "flight_id bigint, sched_dep timestamp_ntz, received_at timestamp_ntz, carrier string, "
        "tail_num string, origin string, dest string, dep_delay int"
    ),
    "flight_lines": "file_name string, line_no bigint, line_text string",
    "flight_corrections": (
        "correction_id bigint, flight_id bigint, issued_at timestamp_ntz, is_delete boolean, "
        "sched_dep timestamp_ntz, origin string, dep_delay int"
    ),
    "book_files": "file_path string, file_text string",
    "book_updates": (
        "update_id bigint, file_path string, changed_at timestamp_ntz, is_delete boolean, file_text string"
    ),
    "book_subjects": "book string, subject string",
    "documents": "doc_id bigint, text string",
    "stop_words": "word string, list_name string",
    "vocabulary_lines": "line_no bigint, line_text string",
    "index_lines": "index_dir string, line_no bigint, line_text string",
    "index_rows": f"index_dir string, written_at timestamp_ntz, word string, postings {POSTINGS_TYPE}",
    "search_requests": "request_id bigint, search_text string",
}

MAX_STOP_WORDS = 100_000

# Maximum micro-batch size when a stream processes a backlog.
BYTES_PER_BATCH = 256 * 1024**3


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_parquet_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    # The file source requires a directory or a glob, so a single file path is rewritten as a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a stream."""
    return read_parquet_stream(spark, get_table_path(data_dir, name), name)


def read_stop_words(
    spark: SparkSession, data_dir: str, list_names: Sequence[str] = ("base",)
) -> list[str]:
    """Return the sorted, distinct words of the named lists in the ``stop_words`` table."""
    stop_words_df = read_table(spark, data_dir, "stop_words").filter(
        col("list_name").isin(*list_names)
    )
    return sorted(
        collect_values(
            stop_words_df.select("word").distinct(), MAX_STOP_WORDS, "stop words"
        )
    )
