"""Shared fixtures: the Spark session, DataFrame factories and end-to-end job results."""

import os
import threading
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import odd_chain
from tests.support import build_calendar_table, get_physical_plan, wide_table
from tillroll.catalog import jobs
from tillroll.sources.calendar import SalesCalendar

DATASET_NAMES = ("odd", "empty", "sf0.01")
MAX_CONCURRENT_JOBS = 5

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.maxMetadataStringLength": "1000",
    # Results must not depend on the time zone, so use one with a fractional-hour UTC offset.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    # The tables are tiny, so query planning and compilation dominate the runtime.
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class JobResult(NamedTuple):
    rows: pa.Table
    plan: str


def pytest_collection_modifyitems(items):
    """Order end-to-end tests last so their jobs run in the background during the other tests."""
    items.sort(key=lambda test: "outcome" in test.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    builder = SparkSession.builder.master("local[*]").config(
        map=SPARK_CONF | checkpoint_conf
    )
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def many_tasks(spark):
    """Return a session with AQE coalescing disabled, so small inputs use all shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""

    def create_df(schema: str, rows, session: SparkSession = spark):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        return session.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    return create_df


@pytest.fixture(scope="session")
def wide(spark):
    """Return a factory that builds a wide sales DataFrame from ``wide_table`` arguments."""
    return lambda *args, **kwargs: spark.createDataFrame(wide_table(*args, **kwargs))


@pytest.fixture(scope="session")
def calendar(spark):
    return SalesCalendar(
        spark.createDataFrame(build_calendar_table(odd_chain.CALENDAR_DAYS))
    )


class DatasetDirs(dict):
    """Map dataset names to directories. Only tests that use sample data need ``TEST_DATA_DIR``."""

    def __missing__(self, dataset: str) -> str:
        return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    tables = odd_chain.tables()
    empty_tables = {
        name: table if name == "sales_calendar" else table[:0]
        for name, table in tables.items()
    }
    return DatasetDirs(
        odd=odd_chain.write(tables, tmp_path_factory.mktemp("odd")),
        empty=odd_chain.write(empty_tables, tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session")
def run_with_plans(spark):
    """Yield a runner that returns a job's rows and its checkpoint, write and result plans."""
    thread_state = threading.local()

    def with_plan_capture(method, get_df):
        def wrapper(self, *args, **kwargs):
            result = method(self, *args, **kwargs)
            if getattr(thread_state, "plans", None) is not None:
                thread_state.plans.append(get_physical_plan(get_df(self)))
            return result

        return wrapper

    def run_job(job, *args) -> JobResult:
        thread_state.plans = []
        try:
            df = job(*args)
            return JobResult(
                df.toArrow(), "\n".join([*thread_state.plans, get_physical_plan(df)])
            )
        finally:
            thread_state.plans = None

    with pytest.MonkeyPatch.context() as patch:
        df_class = type(spark.range(0))
        patch.setattr(
            df_class,
            "checkpoint",
            with_plan_capture(df_class.checkpoint, lambda df: df),
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_capture(DataFrameWriter.parquet, lambda w: w._df),
        )
        yield run_job


@pytest.fixture(scope="session", autouse=True)
def outcomes(request, spark, folders, run_with_plans):
    """Run the jobs needed by the selected tests concurrently, once per job and dataset."""

    def run_job(job: str, dataset: str) -> JobResult:
        # Use one session per job so that temporary config changes don't leak into other jobs.
        return run_with_plans(jobs()[job], spark.newSession(), folders[dataset])

    tests = [test for test in request.session.items if "outcome" in test.fixturenames]
    job_keys = dict.fromkeys(
        (t.callspec.params["job"], t.callspec.params["dataset"]) for t in tests
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {key: pool.submit(run_job, *key) for key in job_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=DATASET_NAMES)
def dataset(request):
    return request.param


@pytest.fixture
def data_dir(folders, dataset):
    return folders[dataset]


@pytest.fixture
def outcome(outcomes, job, dataset):
    return outcomes[job, dataset].result()


@pytest.fixture
def result(outcome):
    """Return the output rows of the job selected by ``parametrize_jobs`` for the dataset."""
    return outcome.rows
