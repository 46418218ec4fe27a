"""Tests for the side outputs (tables and files) that jobs write alongside their main results."""

import gzip
from pathlib import Path

import pandas as pd
from pytest import approx

from millwright.plans import citations, claim_models, landing, recommendations, texts
from millwright.plans.recommendations_sql import PREDICTIONS_BY_USERS
from tests.brute_force import t_two_sided_p_value
from tests.support import assert_same_rows


def test_labor_series_load(run, db, results):
    run(landing.labor_series_load)
    expected = db.sql("""
        SELECT file_id, if(document IS NULL, 'malformed', 'no series')
        FROM (SELECT file_id, try_cast(body AS JSON) AS document FROM landed_files WHERE folder = 'labor_series')
        WHERE coalesce(json_array_length(document, '$.Results.series'), 0) = 0
    """)
    assert_same_rows(results.read("rejected_responses"), expected)


def test_review_dump_load(run, results):
    reviews = run(landing.review_dump_load).assign(length=lambda df: df.text.str.len())
    assert_same_rows(
        results.read("reviews_per_score"),
        reviews.score.value_counts(dropna=False).items(),
    )
    assert_same_rows(
        results.read("helpfulness"),
        reviews.groupby("helpful")[["score", "length"]].mean().reset_index(),
    )


def test_complaint_text_clean(run, results):
    counts = (
        run(texts.complaint_text_clean)
        .cleaned.str.findall("[^ ]+")
        .explode()
        .value_counts()
    )
    top_words = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:20]
    assert_same_rows(
        results.read("commonest_words"),
        [(*item, rank) for rank, item in enumerate(top_words, 1)],
    )


def test_symptom_rule_report(run, results):
    report = run(claim_models.symptom_rule_report).set_index("symp_class_nm")
    confusion_df = results.read("confusion_matrix").toPandas()
    class_totals = {
        "support": confusion_df.groupby("symp_class_nm").qty.sum(),
        "predicted_qty": confusion_df.groupby("predicted").qty.sum(),
        "correct_qty": confusion_df[
            confusion_df.symp_class_nm == confusion_df.predicted
        ]
        .set_index("predicted")
        .qty,
    }
    assert_same_rows(
        pd.DataFrame(class_totals).fillna(0).reset_index(),
        report[list(class_totals)].reset_index(),
    )


def test_citation_monthly_trend(run, results):
    trend = run(citations.citation_monthly_trend)
    (export_path,) = Path(results.path("monthly_trend")).glob("*.csv.gz")
    rows = sorted(
        line.split("|")
        for line in gzip.decompress(export_path.read_bytes()).decode().splitlines()
    )
    assert [row[0] for row in rows] == sorted(trend.month_year)
    assert len(rows[0]) == len(trend.columns) and rows[0][2] == "NULL"


def test_recommend_by_users(run, db, results):
    run(recommendations.recommend_by_users)
    expected = db.sql(
        f"SELECT count(rating), sqrt(avg((predicted - rating) ** 2)) FROM {PREDICTIONS_BY_USERS}"
    )
    assert_same_rows(results.read("fit_report"), expected, rel=1e-6)
