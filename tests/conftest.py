import contextlib
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from blotter.session import build_local_session
from blotter.sources.warehouse import create_scratch_namespace


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        # The session runs thousands of queries, so limit the UI history, which no test reads.
        "spark.driver.memory": "4g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "100",
    }
    # Start outside the repo so Python workers cannot import the library, as on a cluster without it.
    with contextlib.chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_local_session(min(os.cpu_count() or 1, 8), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def namespace(spark: SparkSession) -> str:
    """Create an empty namespace for a single test's tables."""
    return create_scratch_namespace(spark)
