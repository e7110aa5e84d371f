"""File and directory helpers built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer option that makes Spark create SUCCESS_MARKER once all data files are committed.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class FileMetadata(NamedTuple):
    """A file's ``path``, ``size`` in bytes and modification time in ``seconds`` since the Unix epoch."""

    path: str
    size: int
    seconds: int


def _get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by Spark's readers: the application's, with session overrides applied."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, without a trailing slash."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def resolve_path(spark: SparkSession, path: str) -> str:
    """Like ``qualify_path``, but also resolve mount points and symlinks. The path must exist."""
    fs, hadoop_path = get_fs_and_path(spark, f"{path}/")
    return fs.resolvePath(fs.makeQualified(hadoop_path)).toString().rstrip("/")


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a success marker, meaning the Spark job that wrote it completed."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def find_attempt(spark: SparkSession, folder: str) -> tuple[str, bool]:
    """Return ``(path, True)`` for a completed attempt in ``folder``, or ``(path, False)`` for the next unused one."""
    for attempt in count(1):
        path = f"{folder}/attempt-{attempt}"
        if not exists(spark, path):
            return path, False
        if is_write_complete(spark, path):
            return path, True


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iterate_folder(spark: SparkSession, path: str) -> Iterator[tuple[str, bool, int]]:
    """Lazily yield ``(name, is_folder, size)`` for each entry, using the file system's paginated listing."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        # Mount tables list their mount points as symlinks, so look up the target's status.
        target_status = (
            fs.getFileStatus(status.getPath()) if status.isSymlink() else status
        )
        yield status.getPath().getName(), target_status.isDirectory(), target_status.getLen()


def any_file(spark: SparkSession, path: str) -> FileMetadata | None:
    """Return the metadata of an arbitrary file at or under ``path``, or ``None`` if there are no files."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    if not statuses.hasNext():
        return None
    status = statuses.next()
    return FileMetadata(
        status.getPath().toString(),
        status.getLen(),
        status.getModificationTime() // 1000,
    )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Stream a file to a new path, which may be on another file system."""
    fs, hadoop_path = get_fs_and_path(spark, source)
    # Bypass checksums for local files: Hadoop cannot build the checksum path if the file name contains a colon.
    source_fs = fs.getRawFileSystem() if source.startswith("file:") else fs
    file_util = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        source_fs, hadoop_path, *get_fs_and_path(spark, target), False, fs.getConf()
    )


def get_codec_suffixes(spark: SparkSession) -> list[str]:
    """Return the file extensions of the session's Hadoop compression codecs, such as ``.bz2``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = _get_hadoop_conf(spark)
    codecs = hadoop.io.compress.CompressionCodecFactory.getCodecClasses(conf)
    return sorted(
        {
            hadoop.util.ReflectionUtils.newInstance(codec, conf).getDefaultExtension()
            for codec in codecs
        }
    )


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a directory's files, excluding checksum files."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_save_mode(overwrite: bool) -> str:
    """Return the Spark save mode: existing output is an error unless ``overwrite`` is set."""
    return "overwrite" if overwrite else "errorifexists"


def check_outputs_writable(spark: SparkSession, *paths: str, overwrite: bool) -> None:
    """Fail fast if any output path already exists and ``overwrite`` is not set."""
    for path in paths:
        if not overwrite and exists(spark, path):
            raise FileExistsError(f"{path} exists; ask for overwrite to replace it")
