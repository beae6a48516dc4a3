import contextlib
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from pqrmill.session import build_session
from pqrmill.storage import CHECKPOINT_DIR_KEY
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # With so little data, the JVM's optimising compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                "-XX:+UseTransparentHugePages"
            ),
        },
    )
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextlib.contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def written_plans(monkeypatch, settings):
    """Capture the physical plan of every Parquet write in the test, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans


@pytest.fixture
def small_batches(spark, monkeypatch):
    """Fail any `mapInArrow` or `mapInPandas` task that receives a batch larger than 8 MB."""
    dataframe_cls = type(spark.range(0))

    def enforce_batch_limit(method_name, size_of):
        original = getattr(dataframe_cls, method_name)

        def check_size(batch):
            if size_of(batch) > 8e6:
                raise MemoryError(f"a batch of {size_of(batch)} bytes")
            return batch

        def wrapper(df, func, schema):
            return original(df, lambda batches: func(map(check_size, batches)), schema)

        monkeypatch.setattr(dataframe_cls, method_name, wrapper)

    enforce_batch_limit("mapInArrow", lambda batch: batch.nbytes)
    enforce_batch_limit(
        "mapInPandas", lambda batch: batch.memory_usage(deep=True).sum()
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample corpus of a few hundred structures."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the sample corpus with many more edge-case rows."""
    return awkward.write_corpus(sample_dir, tmp_path_factory.mktemp("awkward"))
