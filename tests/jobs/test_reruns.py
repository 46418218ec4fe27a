"""Tests for stateful jobs: idempotent reruns, incremental loads and streaming restarts.

All rows, pages and messages are synthetic test data.
"""

import json
import math
import zlib
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millwright.__main__ import main
from millwright.functions.text import tokenize
from millwright.plans import citations, landing, payroll, streams, texts
from millwright.sources.stored import JobOutput
from millwright.streaming import training
from tests.brute_force import words
from tests.support import assert_same_rows

FILES_SCHEMA = "file_id long, folder string, file_name string, fetched_ts timestamp_ntz, body string"
NOON = datetime(2023, 1, 2, 12)


def _make_landed_files(folder: str, *bodies: str) -> tuple:
    return FILES_SCHEMA, [
        (i, folder, f"{i}.txt", NOON, body) for i, body in enumerate(bodies)
    ]


def test_complaint_load_ingests_each_file_once(spark, tables, tmp_path):
    page = json.dumps({"hits": {"hits": [{"_id": "7", "_source": {"state": ""}}]}})
    initial_dir = tables(
        "first", landed_files=_make_landed_files("complaint_api", page)
    )
    full_dir = tables(
        "both", landed_files=_make_landed_files("complaint_api", page, page, page[:-2])
    )
    for data_dir in (initial_dir, full_dir, full_dir):
        stored_df = landing.complaint_api_load(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        stored_df.select("file_id", "complaint_id", "state", "product"),
        [(0, "7", "", None), (1, "7", "", None)],
    )


def test_incremental_roster_load_inserts_only_new_players(spark, tables, tmp_path):
    def make_page(*players: tuple) -> str:
        template = '<tr class="player"><td><a href="/id/{}/x">Pat</a><td>2020<td>Comets<td>{}<td>1.0-2.5<td>3</tr>'
        return "<table>" + "".join(template.format(*player) for player in players)

    landing.roster_stats_load(
        spark,
        tables(
            "first",
            landed_files=_make_landed_files("rosters", make_page((1, 10), (2, "--"))),
        ),
        tmp_path / "out",
    )
    stored_df = landing.roster_stats_load(
        spark,
        tables(
            "later",
            landed_files=_make_landed_files("rosters", make_page((1, 99), (2, 20))),
        ),
        tmp_path / "out",
    )
    assert_same_rows(stored_df.select("player_id", "games"), [(1, 10), (2, 20)])


def test_citation_merge_is_order_independent_and_idempotent(run, tmp_path):
    for years in ([2016], [2017, 2014], [2015, 2016]):
        merged = run(
            citations.citations_latest_merge, fiscal_years=years, output=tmp_path
        )
    assert_same_rows(merged, run(citations.citations_latest_merge))


def test_citation_merge_rewrites_only_affected_partitions_without_duplicates(
    spark, run, tmp_path
):
    def merge_and_list_files(years: list[int]) -> set[Path]:
        merged = run(
            citations.citations_latest_merge,
            fiscal_years=years,
            bucket_width=250,
            output=tmp_path,
        )
        assert (
            spark.read.parquet(f"{tmp_path}/summonses").count()
            == len(merged)
            == merged.summons_number.nunique()
        )
        return set(tmp_path.glob("summonses/*/*.parquet"))

    before = merge_and_list_files([2014, 2015, 2016])
    after = merge_and_list_files([2017])
    assert len(before) / 2 <= len(before & after) < len(before)


def test_payroll_corrections_are_idempotent(run, tmp_path):
    assert_same_rows(
        run(payroll.staff_pay_corrections, output=tmp_path),
        run(payroll.staff_pay_corrections, output=tmp_path),
    )


def test_pay_report_is_reproducible_from_extract(spark, run, tmp_path):
    assert_same_rows(
        run(payroll.teacher_pay_report, output=tmp_path),
        payroll.rank_districts(JobOutput(spark, tmp_path)),
    )


def test_shipments_load_from_directory_with_explicit_schema(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.b.csv").write_text(
        "Qty, Supp No\r\n3000000000,007\r\n5,NULL\r\n1,2,3\r\n"
    )
    shipments_df = landing.shipments_to_parquet(
        spark,
        "unused",
        f"{tmp_path}/in",
        "supp_no string, qty int, door date",
        tmp_path,
    )
    assert_same_rows(shipments_df, [("a.b", "007", None, None), ("a.b", None, 5, None)])
    assert_same_rows(JobOutput(spark, tmp_path).read("load_report"), [(2, 1)])


def test_word_count_cli_reads_text_files(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("It's it's\n\"quoted 9lives café\n")
    main(
        [
            "word_count",
            "unused",
            f"text_folder={tmp_path}/in",
            "--output",
            str(tmp_path),
        ]
    )
    (export_path,) = tmp_path.glob("word_counts/*.csv")
    assert sorted(export_path.read_text().split()) == [
        "caf,1",
        "it's,2",
        "word,occurrences",
    ]
    assert_same_rows(JobOutput(spark, tmp_path).read("corpus_size"), [(30, 5, 2)])
    main([])
    assert (
        f"word_count: {texts.word_count.__doc__.splitlines()[0]}"
        in capsys.readouterr().out
    )


@pytest.fixture
def resume(spark, frame, tmp_path):
    """Run a streaming job once per input batch, deleting the last commit before each restart to force a replay."""

    def run_with_restarts(job, table: str, *batches: list):
        for rows in batches:
            frame(streams.INPUTS[table][0], rows).coalesce(1).write.parquet(
                f"{tmp_path}/arrivals", mode="append"
            )
            commits = sorted(Path(tmp_path, "checkpoint", "commits").glob("[0-9]*"))
            if commits:
                commits[-1].unlink()
                commits[-1].with_name(f".{commits[-1].name}.crc").unlink()
            result = job(
                spark, "unused", source=f"{tmp_path}/arrivals", output=tmp_path
            )
        return result

    return run_with_restarts


def _make_reading(
    reading_id: int, hours: int, value: float | None, delay_hours: int = 0
) -> tuple:
    ts = NOON + timedelta(hours=hours)
    return reading_id, 1, "Plant", ts, ts + timedelta(hours=delay_hours), value


FIRST_READINGS = [
    _make_reading(1, 0, 5.0),
    _make_reading(2, 1, 9.0),
    _make_reading(2, 1, 9.0),
    _make_reading(3, 2, None),
]
LATER_READINGS = [
    _make_reading(2, 1, 9.0),
    _make_reading(4, 0, 1.0, delay_hours=24),
    _make_reading(5, 0, 70.0, delay_hours=25),
]


def test_readings_are_ingested_exactly_once_across_restart(spark, resume, tmp_path):
    stored_df = resume(
        streams.stream_readings_ingest, "plant_readings", FIRST_READINGS, LATER_READINGS
    )
    assert_same_rows(stored_df, set(FIRST_READINGS + LATER_READINGS))
    pq.write_table(
        stored_df.toArrow(),
        tmp_path / "readings" / "part-of-a-batch-that-failed.parquet",
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/readings"), set(FIRST_READINGS + LATER_READINGS)
    )


def test_running_stats_persist_across_restart(spark, resume, tmp_path):
    stats_df = resume(
        streams.stream_running_stats, "plant_readings", FIRST_READINGS, LATER_READINGS
    )
    assert_same_rows(stats_df, [(1, 1.0, 70.0, NOON + timedelta(hours=1), 9.0)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/meter_stats").select(stats_df.columns), stats_df
    )


def test_windows_deduplicate_and_report_late_readings_separately(
    spark, resume, tmp_path
):
    windows_df = resume(
        streams.stream_reading_windows, "plant_readings", FIRST_READINGS, LATER_READINGS
    )
    assert_same_rows(
        windows_df,
        [("Plant", NOON - timedelta(hours=offset), 3, 15.0, 9.0) for offset in (0, 3)],
    )
    assert_same_rows(JobOutput(spark, tmp_path).read("late_readings"), [("Plant", 1)])


def test_on_time_reading_is_counted_when_its_file_arrives_late(resume):
    newer_rows = [_make_reading(1, 20 * 24, 5.0)]
    windows_df = resume(
        streams.stream_reading_windows,
        "plant_readings",
        newer_rows,
        [_make_reading(2, 0, 7.0), *newer_rows],
    )
    assert_same_rows(windows_df.select("total"), [(5.0,), (5.0,), (7.0,), (7.0,)])


def test_micro_batches_with_restart_match_single_batch_and_keep_output_compacted(
    spark, settings, tmp_path
):
    rows = [_make_reading(i % 40, i % 40 * 7 % 30, float(i % 40)) for i in range(50)]
    table = pa.table(
        list(zip(*rows)),
        ["reading_id", "meter_id", "plant_location", "ts", "received_ts", "value"],
    )
    (tmp_path / "in").mkdir()
    settings({"spark.millwright.streamBatchBytes": 1})
    for row_indices in (range(30), range(30, 50)):
        for i in row_indices:
            pq.write_table(table.slice(i, 1), tmp_path / "in" / f"{i}.parquet")
        windows_df = streams.stream_reading_windows(
            spark, "unused", f"{tmp_path}/in", output=tmp_path / "many"
        )
    assert len(list(tmp_path.glob("many/checkpoint/commits/[0-9]*"))) == 50
    current, previous = (
        list(tmp_path.glob(f"many/{name}/**/*.parquet"))
        for name in ("windows", "_versions/windows")
    )
    assert len(current) == len(previous) == 1
    settings({"spark.millwright.streamBatchBytes": 1 << 30})
    assert_same_rows(
        windows_df, streams.stream_reading_windows(spark, "unused", f"{tmp_path}/in")
    )
    assert sum(row.readings for row in windows_df.collect()) == 2 * 40


def line(line_id: int, text: str, keys: int = 11, **fields) -> tuple:
    message = {
        "text": text,
        "lang": "en",
        "retweeted": False,
        **fields,
    } | dict.fromkeys(map(str, range(keys - 3)))
    return line_id, NOON, json.dumps(message)


def test_feed_originals_parquet_has_no_duplicates_after_restart(
    spark, resume, tmp_path
):
    first_batch = [line(1, "Quorvane café")]
    second_batch = [line(2, "Quorvane café"), line(3, "quorvane café")]
    resume(streams.stream_feed_originals, "feed_lines", first_batch, second_batch)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/texts"),
        [("Quorvane café", 1), ("quorvane café", 3)],
    )


def test_feed_term_counts_deduplicate_texts_across_restart(resume):
    first_batch = [
        line(1, "Quorvane café"),
        line(2, "quorvane short", keys=10),
        (3, NOON, line(3, "quorvane cut")[2][:-1]),
    ]
    second_batch = [
        line(4, "Quorvane café"),
        line(5, "my QUORVANE quorvane"),
        line(6, "quorvane again", retweeted=True),
        (7, NOON, ""),
    ]
    assert_same_rows(
        resume(
            streams.stream_feed_term_counts, "feed_lines", first_batch, second_batch
        ),
        [("quorvane", 3), ("café", 1)],
    )


def test_feed_term_counts_persist_across_noop_batches(resume):
    invalid_batch = [(1, NOON, None), line(2, None)]
    valid_batch = [line(3, "quorvane")]
    counts_df = resume(
        streams.stream_feed_term_counts,
        "feed_lines",
        invalid_batch,
        valid_batch,
        valid_batch,
    )
    assert_same_rows(counts_df, [("quorvane", 1)])


def _fit_batch_model(reviews: list[tuple[float, str]]) -> list[tuple]:
    labelled = [
        ("positive" if score > 3 else "negative", text)
        for score, text in reviews
        if score is not None
    ]
    class_counts = Counter(label for label, _ in labelled)
    doc_freqs = Counter(
        (label, bucket)
        for label, text in labelled
        for bucket in {zlib.crc32(w.encode()) % 2**20 for w in words(text)}
    )
    return [
        (
            label,
            bucket,
            doc_freqs[label, bucket],
            n,
            math.log((doc_freqs[label, bucket] + 1) / (n + 2)),
        )
        for label, n in class_counts.items()
        for bucket in {bucket for _, bucket in doc_freqs}
    ]


def test_streaming_training_is_idempotent_on_batch_replay(resume):
    reviews = [
        (5.0, "good good tea"),
        (1.0, None),
        (None, "unrated"),
        (2.0, "bad tea"),
        (4.0, "Good"),
    ]
    rows = [(i, NOON, *review) for i, review in enumerate(reviews)]
    assert_same_rows(
        resume(streams.stream_sentiment_training, "reviews", rows[:3], rows[3:]),
        _fit_batch_model(reviews),
    )


def test_streaming_model_matches_batch_model(run, db):
    assert_same_rows(
        run(streams.stream_sentiment_training),
        _fit_batch_model(db.sql("SELECT score, text FROM reviews").fetchall()),
    )


def test_streaming_model_classifies_unseen_texts(frame):
    train_df = frame(
        "label string, t string",
        [
            ("up", "good tea"),
            ("up", "good jam"),
            ("up", "good"),
            ("down", "bad tea"),
            ("down", "bad"),
        ],
    )
    model = training.fit_bernoulli_nb(
        training.count_texts_by_bucket(train_df, "label", tokenize("t")), "label"
    )
    test_df = frame("id int, t string", [(1, "so good"), (2, "bad jam")])
    assert_same_rows(
        training.predict_bernoulli_nb(model, "label", test_df, "id", tokenize("t")),
        [(1, "up"), (2, "down")],
    )


def test_retention_rewrites_only_old_partitions_and_rerun_is_noop(
    spark, folder_with, tmp_path
):
    years = [2014, 2014, 2015, 2015, 2016, 2017, None]
    data_dir = folder_with(
        citations=[{"fiscal_year": year, "plate_id": "PLATE"} for year in years]
    )
    options = {"bucket_width": 2, "output": tmp_path / "out"}
    files = []
    for job in (
        citations.citations_latest_merge,
        citations.citations_retention,
        citations.citations_retention,
    ):
        result = job(spark, data_dir, **options)
        files.append(set(tmp_path.glob("out/summonses/*/*.parquet")))
    assert_same_rows(result, [(2015, 2, 0), (2016, 1, 1), (2017, 1, 1), (None, 1, 1)])
    assert (
        sorted(file.parent.name[-1] for file in files[0] & files[1]) == ["2", "3"]
        and files[1] == files[2]
    )


def test_retention_handles_empty_input(spark, folder_with):
    assert citations.citations_retention(spark, folder_with(citations=[])).isEmpty()
