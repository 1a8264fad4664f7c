"""Shared test helpers."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.cli import main


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_rows(folder: str, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB query, ignoring row order and float rounding."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows, folder
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch = next(
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"In {folder}, {name} is {mismatch[0]!r:.300}, not {mismatch[1]!r:.300}"
            )


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
        )
    )


def make_words_df(spark: SparkSession, *words: str | None) -> DataFrame:
    return table(spark, "word string", zip(words))


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted ascending with nulls first."""
    return sorted(
        rows(df), key=lambda row: [(value is not None, value) for value in row]
    )


def read_part_file_lines(folder: Path | str) -> list[str]:
    """Read the lines of all part files in ``folder``, in file name order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [
        line
        for part in parts
        for line in part.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def write_files(root: Path, contents: dict[str, str]) -> None:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content, encoding="utf-8")


def run(root: Path, command: str) -> int:
    """Run a CLI command, expanding each ``@name`` to a path under ``root``."""
    return main([arg.replace("@", f"{root}/") for arg in command.split()])


def count_parquet_rows(folder: Path) -> list[int]:
    """Return the row count of each Parquet table under ``folder``."""
    table_dirs = {path.parent for path in folder.rglob("*.parquet")}
    return [
        sum(pq.read_metadata(part).num_rows for part in table_dir.glob("*.parquet"))
        for table_dir in table_dirs
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
