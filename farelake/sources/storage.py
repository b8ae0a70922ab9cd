"""File system operations that Spark's readers do not provide.

They use Hadoop's `FileSystem` with the session's configuration, so any path that Spark can read works here too.
Paths are plain strings because `pathlib` would turn `s3a://bucket` into `s3a:/bucket`.
"""

import re
import uuid

from pyspark.sql import SparkSession

from farelake.periods import Period

# Spark's readers skip names that start with a dot or an underscore.
_HIDDEN_PREFIXES = (".", "_")


def join(folder: str, *names: str) -> str:
    """Join path segments onto `folder`."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, folder, pattern)
    )


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a non-hidden entry. Listing stops at the first match."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
            return True
    return False


def list_period_folders(
    spark: SparkSession, folder: str, year_key: str, month_key: str
) -> dict[Period, str]:
    """List the non-empty `<year_key>=2023/<month_key>=01` partition directories under `folder`, ordered by period."""
    partition_regex = re.compile(rf"/{year_key}=(\d+)/{month_key}=(\d+)$")
    paths_by_period = {}
    for path in find_paths(spark, folder, f"{year_key}=*/{month_key}=*"):
        match = partition_regex.search(path)
        if match and has_data(spark, path):
            paths_by_period[Period.of(*match.groups())] = path
    return dict(sorted(paths_by_period.items()))


def list_data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the name and size in bytes of each non-hidden file in `folder`."""
    statuses = _glob(spark, folder, f"[^{''.join(_HIDDEN_PREFIXES)}]*")
    return dict(
        sorted((status.getPath().getName(), status.getLen()) for status in statuses)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to `target`, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(_get_filesystem_and_path(spark, source)[1], target_path)
    ):
        raise OSError(f"{source} could not be moved to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _glob(spark: SparkSession, folder: str, pattern: str) -> list:
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(folder))
    fs, hadoop_path = _get_filesystem_and_path(spark, join(escaped_folder, pattern))
    return list(fs.globStatus(hadoop_path) or ())


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class ManagedFolder:
    """A directory with a unique random name. This is the only kind of path that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = join(parent, uuid.uuid4().hex)

    def discard(self, *names: str) -> None:
        """Recursively delete the directory, or one entry in it."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, join(self.path, *names))
        fs.delete(hadoop_path, True)
