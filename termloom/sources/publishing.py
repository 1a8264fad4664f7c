"""Publish a new output directory atomically.

Data is written to a hidden staging directory next to the output, then renamed into place. A failure removes the
staging directory, and even a killed process leaves only a hidden directory, so reruns are never blocked. Object
stores rename one file at a time; readers there should wait for ``_SUCCESS``, which is written last.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from termloom.sources import files

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class StagedOutput:
    """A staging ``folder`` that will be published as ``output``. ``staged / name`` builds a path inside it."""

    spark: SparkSession
    output: str
    folder: str

    def __truediv__(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def place_of(self, path: str) -> str:
        """Map a ``path`` inside the output to its staging location. Other paths are returned unchanged."""
        output, target = (
            files.qualify_path(self.spark, p) for p in (self.output, path)
        )
        return (
            self.folder + target.removeprefix(output)
            if target.startswith(f"{output}/")
            else path
        )


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[StagedOutput]:
    """Yield a staged output and publish it as ``output`` on success. Raises ``FileExistsError`` if ``output`` exists.

    An output nested in another staging directory is written in place, since it is published with that directory.
    """
    files.require_not_exists(spark, output)
    if files.is_staging_path(output):
        yield StagedOutput(spark, output, output)
        _write_success_marker(spark, output)
        return
    with files.folder_beside(spark, output) as staging_dir:
        staged = StagedOutput(spark, output, f"{staging_dir}/draft")
        yield staged
        files.rename(spark, staged.folder, output)
    _write_success_marker(spark, output)


def _write_success_marker(spark: SparkSession, folder: str) -> None:
    if not files.exists(spark, f"{folder}/{_SUCCESS_MARKER}"):
        files.touch(spark, f"{folder}/{_SUCCESS_MARKER}")
