"""The tables that the jobs are tested on, and the jobs' results on them."""

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from millwright.plans.catalog import JOBS, run_job
from millwright.sources.stored import JobOutput
from millwright.sources.tables import SCHEMAS
from tests.rough_tables import write_dirty_tables
from tests.support import connect_duckdb, get_tables_root


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    root = get_tables_root()
    chosen = request.config.getoption("--tables")
    return (
        os.path.join(root, chosen)
        if chosen
        else write_dirty_tables(f"{root}/sf0.01", tmp_path_factory.mktemp("tables"))
    )


@pytest.fixture(scope="session")
def db(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="package")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="package")
def default_result(request, spark, data_dir, outputs):
    """Gives a job's result under its default options as an Arrow table, computing it once.

    The jobs that the selected tests are named after start at once, several at a time, since each is too small to keep
    the cores busy. Blocks are made small, so that hot groups are cut.
    """
    pool = ThreadPoolExecutor(4)
    started = {}

    def start(name: str):
        if name not in started:
            started[name] = pool.submit(
                lambda: run_job(spark, name, data_dir, outputs / name).toArrow()
            )
        return started[name]

    spark.conf.set("spark.millwright.minBlockRows", 256)
    for item in request.session.items:
        name = re.sub(r"^test_(.*\[)?|\]$", "", item.name)
        if name in JOBS and "default_result" in item.fixturenames:
            start(name)
    yield lambda name: start(name).result()
    pool.shutdown(cancel_futures=True)
    spark.conf.unset("spark.millwright.minBlockRows")


@pytest.fixture
def run(spark, data_dir, default_result):
    """Runs a job on the test tables and gives its result as a pandas frame."""

    def result(job, **options):
        return (
            job(spark, data_dir, **options).toPandas()
            if options
            else default_result(job.__name__).to_pandas()
        )

    return result


@pytest.fixture
def results(request, spark, outputs) -> JobOutput:
    """What the job that a test is named after has stored."""
    return JobOutput(spark, outputs / request.node.name.removeprefix("test_"))


@pytest.fixture
def tables(frame, tmp_path):
    """Writes tables, each given as a schema and rows, and gives their folder."""

    def write(folder: str = "data", **contents) -> str:
        for name, (schema, rows) in contents.items():
            frame(schema, rows).coalesce(1).write.parquet(
                f"{tmp_path}/{folder}/{name}.parquet"
            )
        return f"{tmp_path}/{folder}"

    return write


@pytest.fixture
def folder_with(tables):
    """Writes tables from rows given as dictionaries. The first column counts up, and columns not given are null."""

    def write(**contents: list[dict]) -> str:
        def filled(name: str, rows: list[dict]) -> list[tuple]:
            columns = StructType.fromDDL(SCHEMAS[name]).names
            return [(i, *map(row.get, columns[1:])) for i, row in enumerate(rows)]

        return tables(
            **{
                name: (SCHEMAS[name], filled(name, rows))
                for name, rows in contents.items()
            }
        )

    return write
