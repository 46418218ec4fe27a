"""Helpers for comparing results and reading the test tables with DuckDB."""

import importlib.util
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame


def get_tables_root() -> str:
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory, converting NaN to null."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        table = connection.sql(f"FROM '{path}'")
        select_exprs = [
            f"nullif({n}, 'NaN') AS {n}" if str(t) == "DOUBLE" else n
            for n, t in zip(table.columns, table.types)
        ]
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT {', '.join(select_exprs)} FROM '{path}'"
        )
    return connection


def get_reference_sql(job) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


def _plain(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(map(_plain, value))
    if isinstance(value, dict):
        return _plain(sorted(value.items()))
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return (
        None
        if pd.isna(value)
        else value.item() if isinstance(value, np.generic) else value
    )


def collect_rows(table) -> list[tuple]:
    """Collect a Spark or pandas DataFrame, DuckDB relation or iterable as tuples, with None for missing values."""
    if isinstance(table, DataFrame):
        table = table.collect()
    elif isinstance(table, pd.DataFrame):
        table = table.itertuples(index=False)
    elif hasattr(table, "fetchall"):
        table = table.fetchall()
    return [_plain(tuple(row)) for row in table]


def _is_close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_is_close(x, y, rel) for x, y in zip(a, b))
    if (
        a is not None
        and b is not None
        and (isinstance(a, float) or isinstance(b, float))
    ):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        # Sort at reduced precision. The offset shifts rounding boundaries away from round numbers.
        value = float(f"{round(value + 1.2345e-7, 5):.6g}")
    return (0, 0) if value is None else (1, value)


def assert_same_rows(
    actual, expected, rel: float = 1e-9, ordered: bool = False
) -> None:
    """Assert that two tables have the same rows within a floating-point tolerance, ignoring row order by default."""
    actual_rows, expected_rows = collect_rows(actual), collect_rows(expected)
    if not ordered:
        float_indices = {
            i
            for row in actual_rows + expected_rows
            for i, value in enumerate(row)
            if isinstance(value, float)
        }

        def row_sort_key(row: tuple) -> tuple:
            floats = [
                None if row[i] is None else float(row[i]) for i in sorted(float_indices)
            ]
            return _sort_key(
                (
                    *[value for i, value in enumerate(row) if i not in float_indices],
                    *floats,
                )
            )

        actual_rows = sorted(actual_rows, key=row_sort_key)
        expected_rows = sorted(expected_rows, key=row_sort_key)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _is_close(a, b, rel)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}; first difference: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ; (actual, expected): {mismatches[:2]}"
