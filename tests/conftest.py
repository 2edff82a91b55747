import os
import re
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from barloom.operators import distribution
from barloom.session import build_session
from tests.awkward_data import write_data_folder
from tests.comparing import SqlTables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # The tests run many short queries, so the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory containing the smallest dataset plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_data_folder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def sql(data_dir) -> SqlTables:
    return SqlTables(data_dir)


@pytest.fixture
def run(spark, data_dir):
    """Provide a function that runs a query on the test data and returns an Arrow table."""
    return lambda query: query(spark, data_dir).toArrow()


@pytest.fixture
def setting(spark):
    """Provide a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(setting) -> None:
    """Disable AQE coalescing so small inputs stay spread across shuffle partitions, as large inputs would."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def without_broadcasts(setting, monkeypatch) -> list[set[str]]:
    """Disable broadcast joins and record the columns of both sides of each later join keyed only on ticker."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(distribution, "BROADCAST_LIMIT_BYTES", 0)
    shuffled_columns = []
    original_join = DataFrame.join

    def join_and_inspect(left: DataFrame, right: DataFrame, *args) -> DataFrame:
        joined_df = original_join(left, right, *args)
        plan = joined_df._jdf.queryExecution().sparkPlan().toString()
        if re.fullmatch(
            r"ticker#\d+", next(iter(re.findall(r"Join \[(.*?)\]", plan)), "")
        ):
            shuffled_columns.extend([set(left.columns), set(right.columns)])
        return joined_df

    monkeypatch.setattr(DataFrame, "join", join_and_inspect)
    return shuffled_columns
