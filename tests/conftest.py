import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from starplate.session import build_session
from starplate.sources.folder import Folder
from starplate.sources.warehouse import Warehouse
from tests import awkward
from tests.rows import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a non-UTC session to expose time zone assumptions, with task retries enabled as on a cluster."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Makes every table count as too large to broadcast, so joins run as they do at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast threshold so every table is treated as large, while still allowing bounded broadcasts."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> Iterator[list[str]]:
    """Capture each Parquet write's plan. Fail on Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    yield plans
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"),
        awkward.chicago_rows(),
        awkward.dallas_rows(),
        awkward.chicago_files(),
        awkward.dallas_files(),
    )


@pytest.fixture(params=["awkward", "sf0.01"])
def either_data(
    request: pytest.FixtureRequest, awkward_data: str, data_root: Path
) -> str:
    """Parametrize a test over the edge-case dataset and the supplied dataset."""
    return (
        awkward_data if request.param == "awkward" else str(data_root / request.param)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_once_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that makes a table's next write fail just before commit, or just after if ``after`` is set."""
    original_create = Folder.create

    def inject_failure(table: str, after: bool = False) -> None:
        def create_or_fail(folder: Folder, name: str, text: str) -> None:
            if name.startswith(f"{table}/"):
                monkeypatch.setattr(Folder, "create", original_create)
                if after:
                    original_create(folder, name, text)
                raise InterruptedError(f"stopped while writing {table}")
            original_create(folder, name, text)

        monkeypatch.setattr(Folder, "create", create_or_fail)

    return inject_failure
