"""Tests for readers, writers and stored tables. All file contents are synthetic."""

import gzip
import io
import tarfile
import zipfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, raise_error, translate

from millwright import runtime
from millwright.sources import files, formats, sinks
from millwright.sources.archives import read_archives
from millwright.sources.stored import JobOutput
from tests.support import assert_same_rows


@pytest.fixture
def folder(tmp_path):
    """Return a helper that writes each keyword argument to <name>.txt and returns the directory path."""

    def write_files(**contents: str) -> str:
        (tmp_path / "in").mkdir()
        for name, text in contents.items():
            (tmp_path / "in" / f"{name}.txt").write_bytes(text.encode())
        return str(tmp_path / "in")

    return write_files


def test_reads_delimited_files(spark, folder):
    path = folder(jan="id;v\n1;NA\n2;?\n", feb="id;v\n3;0.5\n")
    assert_same_rows(
        files.read_csv(spark, path, "id int, v double", ";", na_values=["NA", "?"]),
        [(1, None), (2, None), (3, 0.5)],
    )
    assert_same_rows(
        files.read_files_tagged(spark, f"{path}/*.txt", sep=";").drop("v"),
        [(1, "jan"), (2, "jan"), (3, "feb")],
    )


def test_quarantines_malformed_csv_rows(spark, folder):
    converters = {"cost": lambda cost: translate(cost, "$", "")}
    valid_df, malformed_df = files.read_csv_dirty(
        spark,
        folder(a="id,cost\n1,$5\n2,free\n3,4,5\n4\n"),
        "id int, cost int",
        converters,
    )
    assert_same_rows(valid_df, [(1, 5), (2, None)])
    assert_same_rows(malformed_df, [("3,4,5",), ("4",)])


def test_reads_common_columns_under_schema_drift(spark, folder):
    path = folder(old="a,b,c\n1,2,3\n", new="c,d,a\n4,5,6\n")
    assert_same_rows(
        files.read_common_columns(spark, [f"{path}/old.txt", f"{path}/new.txt"]),
        [(1, 3), (6, 4)],
    )


def test_reads_json_lines_and_multiline_json(spark, tmp_path):
    (tmp_path / "lines.json.gz").write_bytes(
        gzip.compress(b'{"a": 1}\n{"a": \n{"a": 3}\n')
    )
    (tmp_path / "whole.json").write_text('{\n "a":\n 4\n}')
    assert_same_rows(
        files.read_json(spark, f"{tmp_path}/lines.json.gz", "a int"), [(1,), (3,)]
    )
    assert_same_rows(
        files.read_json(spark, f"{tmp_path}/whole.json", multiline=True), [(4,)]
    )


def test_parses_quoted_fields(frame):
    parsed_df = formats.parse_delimited_rows(
        frame("body string", [('﻿ Full Name ,b,c\r\n"Doe, ""J""",,x\r\n\r\n',)]),
        quoting=True,
    )
    assert_same_rows(parsed_df, [(["full_name", "b", "c"], ['Doe, "J"', "", "x"])])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_key_value_records_from_files_and_dataframes(spark, folder, line_end):
    path = folder(dump="\na: 1\nstray\na: 2: 3\n\n\n\nb: \n".replace("\n", line_end))
    expected = [({"a": "2: 3", "unknown": "stray"},), ({"b": ""},)]
    assert_same_rows(formats.read_records(spark, path).select("record"), expected)
    assert_same_rows(
        formats.parse_key_value_records(
            files.read_text(spark, path, whole_file=True)
        ).select("record"),
        expected,
    )


def test_parses_fasta_from_files_and_dataframes(spark, folder):
    path = folder(genes=">one first  gene \r\nac gt\r\n\r\nNN\r\n>empty\n>\nTT")
    expected = [("one", "first  gene", "ACGTNN"), ("empty", None, ""), ("", None, "TT")]
    assert_same_rows(formats.read_fasta(spark, path).drop("file_name"), expected)
    assert_same_rows(
        formats.parse_fasta_records(
            files.read_text(spark, path, whole_file=True).select("body")
        ).drop("seq_no"),
        expected,
    )


def test_reads_csv_from_zip_and_tar_archives(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("rows.csv", "n,word\n1,é\n".encode("latin-1"))
        archive.writestr("notes.md", "not,data\n0,no\n")
    with tarfile.open(tmp_path / "b.tar.gz", "w:gz") as archive:
        member = tarfile.TarInfo("more.csv")
        member.size = 10
        archive.addfile(member, io.BytesIO(b"n,word\n2,b"))
    (tmp_path / "cut.zip").write_bytes((tmp_path / "a.zip").read_bytes()[:40])
    df = read_archives(
        spark, str(tmp_path), "n int, word string", "*.csv", "latin-1", header="true"
    )
    assert_same_rows(df, [("rows.csv", 1, "é"), ("more.csv", 2, "b")])


def test_csv_round_trip_preserves_special_characters_and_nulls(frame, tmp_path):
    df = frame(
        "id int, t string",
        enumerate(
            [" padded ", 'say "hi", then\nleave', "back\\slash", "a\r\nb", "", None]
        ),
    )
    assert_same_rows(
        sinks.write_csv(
            df, f"{tmp_path}/out", n_files=1, null="NULL", compression="gzip"
        ),
        df,
    )
    assert len(list(tmp_path.glob("out/*.csv.gz"))) == 1


def test_compaction_and_partitioning(spark, folder, tmp_path):
    compacted_df = sinks.compact_to_parquet(
        spark,
        folder(a="m,v\n01,1\n", b="m,v\n02,2\n"),
        f"{tmp_path}/compact",
        "m string, v int",
    )
    assert len(list(tmp_path.glob("compact/*.parquet"))) == 1
    assert_same_rows(
        sinks.write_partitioned(compacted_df, f"{tmp_path}/by_month", "m"),
        [("01", 1), ("02", 2)],
    )
    assert sorted(path.name for path in tmp_path.glob("by_month/m=*")) == [
        "m=01",
        "m=02",
    ]


@pytest.mark.parametrize(
    ("write", "file_format"),
    [
        (sinks.write_compact, "parquet"),
        (lambda df, path: sinks.write_partitioned(df, path, "month"), "parquet"),
        (sinks.write_csv, "csv"),
    ],
)
def test_spark_and_duckdb_read_only_last_successful_write(
    spark, frame, tmp_path, write, file_format
):
    path = f"{tmp_path}/result"
    for rows in ([(1, "jan"), (2, "feb")], [(3, "feb")]):
        write(frame("qty int, month string", rows), path)
    with pytest.raises(Exception, match="lost"):
        write(
            spark.range(1).selectExpr(
                "id AS qty", "string(raise_error('lost')) AS month"
            ),
            path,
        )
    assert_same_rows(
        spark.read.load(path, file_format, header=True, inferSchema=True), [(3, "feb")]
    )
    assert_same_rows(duckdb.sql(f"FROM '{path}/**/*.{file_format}'"), [(3, "feb")])


def test_write_refuses_to_overwrite_unrelated_files(spark, folder):
    path = folder(notes="someone else's")
    with pytest.raises(FileExistsError):
        sinks.write_compact(spark.range(1), path)
    assert [file.read_text() for file in Path(path).iterdir()] == ["someone else's"]


def test_materialize_replaces_table_or_temp_view_with_same_name(spark, tmp_path):
    for row_count, path in enumerate(
        [f"{tmp_path}/named", f"{tmp_path}/named", None, f"{tmp_path}/other"]
    ):
        sinks.materialize(spark.range(row_count), "named_result", path)
        assert spark.table("named_result").count() == row_count
        assert spark.newSession().catalog.tableExists("named_result") == bool(path)


def test_sql_binds_parameters_and_materialized_result_is_queryable(
    spark, frame, tmp_path
):
    names_df = frame("name string", [("a",), ("b",), ("x') OR ('1' = '1",)])
    query = "SELECT * FROM {names} WHERE array_contains(:wanted, name)"
    sinks.materialize(
        sinks.sql(spark, query, {"wanted": ["a", "x') OR ('1' = '1"]}, names=names_df),
        "picked",
        f"{tmp_path}/picked",
    )
    assert spark.sql("SELECT count(*) FROM picked").first()[0] == 2


def test_failed_publish_leaves_stored_table_unchanged(spark, tmp_path):
    output = JobOutput(spark, tmp_path)
    output.publish("ids", spark.range(2))
    output.publish("ids", output.read("ids").withColumn("id", col("id") + 10))
    with pytest.raises(Exception, match="lost"):
        output.publish(
            "ids", spark.range(1).select(raise_error("lost").cast("long").alias("id"))
        )
    assert_same_rows(output.read("ids"), [(10,), (11,)])
    assert_same_rows(
        duckdb.sql(f"FROM '{tmp_path}/_versions/ids/*/*.parquet'"), [(0,), (1,)]
    )


def test_insert_absent_skips_existing_keys(spark, tmp_path):
    output = JobOutput(spark, tmp_path)
    assert output.read("ids", "id long").isEmpty()
    output.append("ids", spark.range(1).union(spark.range(1)))
    assert_same_rows(
        output.insert_absent("ids", spark.range(2), ["id"]), [(0,), (0,), (1,)]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/ids"), [(0,), (0,), (1,)])


def test_parquet_checkpoints_are_written_to_checkpoint_dir(spark):
    assert all(
        runtime.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in runtime.checkpoint_to_parquet(spark.range(3)).inputFiles()
    )


def test_collect_bounded_raises_when_row_limit_exceeded(spark):
    with pytest.raises(ValueError, match="More than 2 classes"):
        runtime.collect_bounded(spark.range(3), 2, "classes")


def test_loop_checkpointer_deletes_previous_checkpoint(spark):
    checkpoint = runtime.make_loop_checkpointer()
    first_df = checkpoint(spark.range(2))
    first_checkpoint_dir = Path(first_df.inputFiles()[0].removeprefix("file://")).parent
    assert first_checkpoint_dir.exists()
    assert_same_rows(checkpoint(first_df.selectExpr("id + 1 AS id")), [(1,), (2,)])
    assert not first_checkpoint_dir.exists()


def test_bounded_iterations_raises_when_exhausted():
    with pytest.raises(RuntimeError, match="The fit did not converge in 3 steps"):
        list(runtime.bounded_iterations(3, "The fit"))
