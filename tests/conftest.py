from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from termloom.session import build_session
from termloom.settings import BROADCAST_BYTES, SEGMENT_POSTINGS
from tests.awkward_tables import write_edge_case_tables
from tests.support import configured, get_data_folder, get_physical_plan, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-scale plans on small inputs: no broadcasts, no partition coalescing, tiny segments."""
    settings = {
        BROADCAST_BYTES.key: 0,
        SEGMENT_POSTINGS.key: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample", "awkward"])
def collection(request, awkward_dir) -> str:
    """Return the dataset folder, parametrized over the sample and edge-case tables."""
    return get_data_folder("sf0.01") if request.param == "sample" else awkward_dir


@pytest.fixture
def pets(spark) -> DataFrame:
    lines = [
        ("a.txt", "The cat saw the cat."),
        ("a.txt", "The dog ran."),
        ("b.txt", "the Dog and the bird"),
    ]
    return table(spark, "doc string, text string", lines)


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every Parquet write in the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
