"""Read and write indexes and scores in the four supported storage formats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType

from shelfwing.sources import files

# Spark's bundled Avro source can be loaded by class name even when its short name is not registered.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

# Format name -> (Spark data source, compression codec).
FORMATS = {
    "text": ("text", "none"),
    "avro": (AVRO_SOURCE, "snappy"),
    "parquet": ("parquet", "none"),
    "snappy": ("parquet", "snappy"),
}

# By default Parquet buffers 100 rows before checking the row group size, and Spark reads thousands
# of rows per batch. Rows with large arrays need small row groups and frequent size checks.
ARRAY_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "10",
}


def _get_source_and_codec(storage: str) -> tuple[str, str]:
    if storage not in FORMATS:
        raise ValueError(
            f"unknown format {storage!r}; choose one of {', '.join(FORMATS)}"
        )
    return FORMATS[storage]


def save(
    frame: DataFrame,
    path: str,
    storage: str,
    overwrite: bool = False,
    folders_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> None:
    """Write ``frame`` in one of ``FORMATS``, partitioned by the ``folders_by`` columns."""
    source, codec = _get_source_and_codec(storage)
    writer = (
        frame.write.format(source)
        .options(compression=codec, **files.SUCCESS_MARKER_OPTIONS)
        .options(**options or {})
    )
    if any(isinstance(field.dataType, (ArrayType, MapType)) for field in frame.schema):
        writer = writer.options(**ARRAY_ROW_PARQUET_OPTIONS)
    writer.mode(files.get_save_mode(overwrite)).partitionBy(*folders_by).save(path)


def load(
    spark: SparkSession, path: str, storage: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a directory in one of ``FORMATS``, inferring the schema from the files if ``schema`` is omitted."""
    return spark.read.load(
        path, format=_get_source_and_codec(storage)[0], schema=schema
    )


def write_and_reload(frame: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``frame`` as Snappy-compressed Parquet and read it back."""
    save(frame, path, "snappy", overwrite)
    return load(frame.sparkSession, path, "snappy", frame.schema)
