"""File system operations that the DataFrame API does not provide."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_UNFINISHED = "/.unfinished-"


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def escape_partition_value(spark: SparkSession, value: str) -> str:
    """Escape ``value`` as Spark's writers do in ``key=value`` partition directory names."""
    return spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(
        value
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def unmounted(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount table to its physical location."""
    fs, hadoop_path = locate(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input does not exist: {path}")


def require_not_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists."""
    if exists(spark, path):
        raise FileExistsError(f"Output already exists: {path}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def require_not_file(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists and is not a directory."""
    if exists(spark, path) and not is_folder(spark, path):
        raise FileExistsError(f"A folder is needed, but this is a file: {path}")


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if ``folder`` is missing."""
    fs, glob_path = locate(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or ()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    fs.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` exists."""
    require_not_exists(spark, target)
    fs, source_path = locate(spark, source)
    if not fs.rename(source_path, locate(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def is_staging_path(path: str) -> bool:
    """Return whether ``path`` is inside a staging directory from :func:`folder_beside`."""
    return _UNFINISHED in path


@contextmanager
def folder_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique path for a hidden staging directory next to ``path``, and delete that directory on exit."""
    staging_dir = (
        f"{qualify_path(spark, path).rpartition('/')[0]}{_UNFINISHED}{uuid.uuid4().hex}"
    )
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = locate(spark, staging_dir)
        fs.delete(hadoop_path, True)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename the file ``source`` to ``target``, so that readers see either the old or the new file."""
    source_path, target_path = (
        locate(spark, qualify_path(spark, path))[1] for path in (source, target)
    )
    if target_path.toUri().getScheme() == "file":
        # Hadoop's local file system would delete the target first, which is not atomic.
        _replace_local_file(
            Path(source_path.toUri().getPath()), Path(target_path.toUri().getPath())
        )
        return
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
    hadoop_fs.FileContext.getFileContext(
        target_path.toUri(), spark._jsc.hadoopConfiguration()
    ).rename(source_path, target_path, rename_options)


def _replace_local_file(source: Path, target: Path) -> None:
    """Replace a local file and any existing checksum file. None is added, as it would prevent manual edits."""
    os.replace(source, target)
    source_checksum, target_checksum = (
        path.with_name(f".{path.name}.crc") for path in (source, target)
    )
    if target_checksum.exists():
        os.replace(source_checksum, target_checksum)
