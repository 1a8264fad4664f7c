"""Replace outputs atomically using versioned snapshots, so that readers never see a partial write.

Each snapshot is written to its own subdirectory and becomes visible once its commit marker is created.
No rename is needed, so this is also safe on object stores. Old snapshots are left to the directory
owner's retention policy. Assumes a single writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from termloom.sources import files

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT_PREFIX = "snapshot"


@contextmanager
def committing(spark: SparkSession, stem: str) -> Iterator[str]:
    """Yield a unique directory path prefixed with ``stem``, and write its commit marker on success."""
    folder = f"{stem}-{uuid.uuid4().hex[:12]}"
    yield folder
    files.touch(spark, f"{folder}/{_COMMIT_MARKER}")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a commit marker, meaning that it was fully written."""
    return files.exists(spark, f"{folder}/{_COMMIT_MARKER}")


@contextmanager
def new_snapshot(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a directory to write to, and commit it as the latest snapshot of ``path`` on success."""
    files.require_not_file(spark, path)
    attempts = _list_snapshot_attempts(spark, path)
    version = int(attempts[-1].split("-")[1]) + 1 if attempts else 1
    with committing(spark, f"{path}/{_SNAPSHOT_PREFIX}-{version:010d}") as snapshot_dir:
        yield snapshot_dir


def find_latest_snapshot(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed snapshot of ``path``, or ``None`` if there is none."""
    return next(_iter_committed_snapshots(spark, path), None)


def resolve_snapshot_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to its latest committed snapshot, or return it unchanged if it isn't versioned.

    ``versioned/child`` resolves to ``child`` in the latest snapshot of ``versioned`` that contains it, so a
    snapshot supersedes only the entries it contains.
    """
    parent, _, child = path.rpartition("/")
    if parent and not files.exists(spark, path):
        candidates = (
            f"{snapshot_dir}/{child}"
            for snapshot_dir in _iter_committed_snapshots(spark, parent)
        )
        path = next(
            (candidate for candidate in candidates if files.exists(spark, candidate)),
            path,
        )
    files.require_exists(spark, path)
    if not _list_snapshot_attempts(spark, path):
        return path
    snapshot_dir = find_latest_snapshot(spark, path)
    if snapshot_dir is None:
        raise FileNotFoundError(f"No version was finished: {path}")
    return snapshot_dir


def _iter_committed_snapshots(spark: SparkSession, path: str) -> Iterator[str]:
    snapshot_dirs = (
        f"{path}/{name}" for name in reversed(_list_snapshot_attempts(spark, path))
    )
    return (
        snapshot_dir
        for snapshot_dir in snapshot_dirs
        if is_committed(spark, snapshot_dir)
    )


def _list_snapshot_attempts(spark: SparkSession, path: str) -> list[str]:
    return files.list_names(spark, path, f"{_SNAPSHOT_PREFIX}-{'[0-9]' * 10}-*")
