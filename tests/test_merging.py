"""Tests for merging into a bucketed table, including the results seen by plain Parquet readers."""

import duckdb
import pytest
from pyspark.sql.functions import col, isnull, raise_error

from millwright.sources import merging
from millwright.sources.merging import BucketedTable, KeyBuckets
from tests.support import assert_same_rows

ROWS_SCHEMA = "id long, version string"
EXISTING_ROWS = [(key, "old") for key in (None, -25, 1, 2, 11, 21)]


@pytest.fixture
def reopened(spark, tmp_path):
    """Return a factory that opens a fresh instance of the table to simulate a new run."""
    return lambda width=10: BucketedTable(
        spark, f"{tmp_path}/table", "id", KeyBuckets("id", width, count=8)
    )


def test_merge_rewrites_only_affected_partitions(spark, frame, reopened, tmp_path):
    reopened().merge(frame(ROWS_SCHEMA, EXISTING_ROWS))
    files_before = set(tmp_path.glob("table/*/*.parquet"))
    changes = [(None, "new"), (2, "new"), (80, "new"), (35, "new")]
    reopened().merge(frame(ROWS_SCHEMA, changes))
    replaced_files = files_before - set(tmp_path.glob("table/*/*.parquet"))
    assert [file.parent.name for file in replaced_files] == ["bucket_8_by_10=0"]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table").select("id", "version"),
        dict(EXISTING_ROWS + changes).items(),
    )
    assert_same_rows(
        duckdb.sql(f"SELECT id, version FROM '{tmp_path}/table/*/*.parquet'"),
        dict(EXISTING_ROWS + changes).items(),
    )


def test_merge_with_unique_keys_gives_same_result_in_fewer_jobs(spark, frame, tmp_path):
    changes = [(None, "new"), (-25, None), (80, "new"), (35, "new")]
    job_counts = {}
    for unique_keys in (False, True):
        table = BucketedTable(
            spark, f"{tmp_path}/{unique_keys}", "id", KeyBuckets("id", 10, count=8)
        )
        table.merge(frame(ROWS_SCHEMA, EXISTING_ROWS))
        files_before = set(tmp_path.glob(f"{unique_keys}/*/*.parquet"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", table.path)
        for rows in (changes, []):
            table.merge(frame(ROWS_SCHEMA, rows), unique_keys=unique_keys)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert_same_rows(table.read(ROWS_SCHEMA), dict(EXISTING_ROWS + changes).items())
        assert sorted(
            file.parent.name[-1] for file in files_before if file.exists()
        ) == ["1", "2"]
        job_counts[unique_keys] = len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(table.path)
        )
    assert job_counts[True] <= job_counts[False] - 3


def test_retains_previous_run_versions_but_not_intermediate_versions(
    frame, reopened, tmp_path
):
    reopened().merge(frame(ROWS_SCHEMA, [(1, "earlier run")]))
    table = reopened()
    for version in "abc":
        table.merge(frame(ROWS_SCHEMA, [(1, version)]))
    assert_same_rows(table.read(ROWS_SCHEMA), [(1, "c")])
    assert_same_rows(
        duckdb.sql(f"SELECT version FROM '{tmp_path}/_versions/**/*.parquet'"),
        [("earlier run",)],
    )


def test_failed_write_leaves_table_unchanged(frame, reopened):
    reopened().merge(frame(ROWS_SCHEMA, EXISTING_ROWS))
    with pytest.raises(Exception, match="lost"):
        reopened().merge(
            frame(ROWS_SCHEMA, EXISTING_ROWS),
            lambda target_df, _: target_df.filter(isnull(raise_error("lost"))),
        )
    assert_same_rows(reopened().read(ROWS_SCHEMA), EXISTING_ROWS)


@pytest.mark.parametrize("same_run", [False, True])
def test_next_run_recovers_from_failure_between_partition_swaps(
    frame, reopened, monkeypatch, same_run
):
    table = reopened()
    changes = [(key, "new") for key in (1, 11, 21)]
    swaps = iter([merging.swap])
    table.merge(frame(ROWS_SCHEMA, EXISTING_ROWS))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(merging, "swap", lambda *paths: next(swaps)(*paths))
        (table if same_run else reopened()).merge(frame(ROWS_SCHEMA, changes))
    assert_same_rows(
        reopened().read(ROWS_SCHEMA), dict(EXISTING_ROWS + changes).items()
    )


def test_merge_can_empty_partition_and_empty_merge_is_noop(frame, reopened):
    table = reopened()
    table.merge(frame(ROWS_SCHEMA, []))
    assert table.read(ROWS_SCHEMA).isEmpty()
    table.merge(frame(ROWS_SCHEMA, EXISTING_ROWS))
    table.merge(
        frame(ROWS_SCHEMA, EXISTING_ROWS[3:5]),
        lambda target_df, deletes_df: target_df.exceptAll(deletes_df),
    )
    assert_same_rows(table.read(ROWS_SCHEMA), EXISTING_ROWS[:3] + EXISTING_ROWS[5:])


def test_rejects_mismatched_bucket_layout(frame, reopened):
    reopened().merge(frame(ROWS_SCHEMA, EXISTING_ROWS))
    with pytest.raises(FileExistsError, match="bucket_8_by_20"):
        reopened(width=20)


def test_update_and_delete_follow_sql_semantics_and_skip_unaffected_partitions(
    frame, reopened, tmp_path
):
    schema = "id long, a int, b int"
    rows = [(1, 1, 2), (2, None, 5), (11, 7, 0), (21, 3, 3), (None, 0, 1), (31, 9, 9)]
    reopened().merge(frame(schema, rows))
    files_before = set(tmp_path.glob("table/*/*.parquet"))
    table = reopened()
    table.update_where("a < b", a=col("b") * 10.0, b=col("a"))
    table.delete_where("a = 7")
    unchanged_files = files_before & set(tmp_path.glob("table/*/*.parquet"))
    assert sorted(file.parent.name for file in unchanged_files) == [
        "bucket_8_by_10=2",
        "bucket_8_by_10=3",
    ]
    expected = [(1, 20, 1), (2, None, 5), (21, 3, 3), (None, 10, 0), (31, 9, 9)]
    assert_same_rows(table.read(schema), expected)
    assert_same_rows(
        duckdb.sql(f"SELECT id, a, b FROM '{tmp_path}/table/*/*.parquet'"), expected
    )


@pytest.mark.parametrize("column", ["id", "ID", "unknown"])
def test_update_rejects_key_and_unknown_columns(frame, reopened, column):
    table = reopened()
    table.update_where("true", version="nothing is stored yet")
    table.delete_where("true")
    table.merge(frame(ROWS_SCHEMA, EXISTING_ROWS))
    with pytest.raises(ValueError, match=column):
        table.update_where("true", **{column: 1})


def test_merge_preserves_omitted_columns_and_casts_to_target_types(
    frame, reopened, tmp_path
):
    reopened().merge(
        frame("id long, a long, b string", [(None, 0, "n"), (1, 1, "x"), (2, 2, "y")])
    )
    reopened().merge(frame("id int, A string", [(None, "9"), (1, "10"), (45, "11")]))
    expected = [(None, 9, "n"), (1, 10, "x"), (2, 2, "y"), (45, 11, None)]
    assert_same_rows(
        duckdb.sql(f"SELECT id, a, b FROM '{tmp_path}/table/*/*.parquet'"), expected
    )


def test_update_and_delete_preserve_columns_added_by_schema_evolution(frame, reopened):
    evolved_schema = f"{ROWS_SCHEMA}, note string"
    reopened().merge(frame(ROWS_SCHEMA, [(1, "old"), (21, "old")]))
    reopened().merge(frame(evolved_schema, [(22, "new", "kept"), (23, "new", "gone")]))
    reopened().delete_where("id = 23")
    reopened().update_where("id = 1", note="added")
    assert_same_rows(
        reopened().read(evolved_schema),
        [(1, "old", "added"), (21, "old", None), (22, "new", "kept")],
    )


def test_merge_rejects_duplicate_keys_and_dropped_columns_without_modifying_table(
    frame, reopened
):
    table = reopened()
    table.merge(frame(ROWS_SCHEMA, EXISTING_ROWS))
    with pytest.raises(ValueError, match="Several changes"):
        table.merge(frame(ROWS_SCHEMA, [(None, "a"), (None, "b"), (11, "c")]))
    with pytest.raises(ValueError, match="version"):
        table.merge(
            frame(ROWS_SCHEMA, EXISTING_ROWS),
            lambda target_df, _: target_df.select("id"),
        )
    assert_same_rows(reopened().read(ROWS_SCHEMA), EXISTING_ROWS)
