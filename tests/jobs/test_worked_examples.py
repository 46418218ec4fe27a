"""Tests that run jobs on small synthetic inputs and compare against hand-computed results."""

import json
import math
from datetime import date, datetime

from millwright.plans import citations, claim_models, forecasts, orders, readings, texts
from millwright.sources.stored import JobOutput
from tests.support import assert_same_rows

# Each of these values excludes a claim from the defect count.
EXCLUSIONS = [
    {"ro_dt": None},
    {"vin_sk": None},
    {"vin_sk": 99},
    {"camp_cd": "recall"},
    {"clm_no": "T1"},
    {"clm_no": "R1"},
    {"fail_part_no": None},
    {"fail_part_no": "TCHV"},
    {"fail_part_no": "TCAV"},
    {"fail_part_no": "08123"},
    {"subl_01_cd": "GW"},
    {"subl_02_cd": "GW"},
    {"repl_part_qty": 0},
    {"adj_part_qty": 0},
]


def test_reloading_extract_with_new_rows_does_not_double_count(spark, tables, tmp_path):
    schema = "summons_number long, fiscal_year int"
    for name, years in {"first": [2015, 2016], "grown": [2016, 2016]}.items():
        data_dir = tables(name, citations=(schema, [(1, year) for year in years]))
        merged_df = citations.citations_latest_merge(
            spark, data_dir, output=tmp_path / "out"
        )
    assert_same_rows(merged_df.select("fiscal_year", "versions"), [(2016, 3)])


def test_mentions_preserve_accents_and_ignore_emails_and_html_entities(
    spark, folder_with
):
    line = json.dumps({"text": "#Café (@ann) bob@example.com it&#39;s #café @@ann a#b"})
    mentions_df = texts.feed_mentions(spark, folder_with(feed_lines=[{"line": line}]))
    assert_same_rows(mentions_df, [("#café", 2, 0.5), ("@ann", 2, 0.5)])


def test_symptom_scoring_succeeds_when_all_costs_are_unparseable(spark, folder_with):
    claims = [
        {"symp_class_nm": label, "text_cluster_family": label, "part_cost_usd": "N/A"}
        for label in "ab" * 40
    ]
    scored_df = claim_models.symptom_class_scoring(
        spark, folder_with(claims=[*claims, {}])
    ).toPandas()
    assert (
        scored_df.predicted.notna().all()
        and (scored_df.predicted == scored_df.symp_class_nm).sum() == 80
    )


def test_week_sheet_pagination_and_tidy_output(spark, folder_with, tmp_path):
    values = {(1, 31): 9.0, (2, 4): 3.0, (2, 5): 3.0, (2, 6): 1.0, (2, 7): 9.0}
    rows = [
        {"plant_location": "P", "ts": datetime(2023, *day, 23), "value": value}
        for day, value in values.items()
    ]
    options = {
        "start": 1,
        "stop": 1,
        "columns": ["week_end", "week_total"],
        "of_type": "string",
        "output": tmp_path,
    }
    page_df = readings.plant_week_sheet(
        spark, folder_with(plant_readings=rows), "2023-02", "2023-02-06", **options
    )
    assert_same_rows(page_df, [(date(2023, 2, 5), 6.0, "P", "power", "sat")])
    tidy_df = (
        JobOutput(spark, tmp_path)
        .read("tidy_sheet")
        .dropna()
        .select("weekday", "power", "readings")
    )
    assert_same_rows(tidy_df, [("sat", 3, 1), ("sun", 3, 1), ("mon", 1, 1)])


def test_daily_changes_skip_day_after_outage(spark, folder_with):
    usage = {1: {1: 1.0, 2: 2.0, 3: 2.0, 5: 4.0, 6: 4.0}, 2: {1: 1.0, 2: 2.0, 3: 4.0}}
    rows = [
        {"meter_id": m, "ts": datetime(2023, 1, day), "value": value}
        for m in usage
        for day, value in usage[m].items()
    ]
    stddev = math.sqrt(2 / 3)
    expected = (1, 4, 0.0, stddev, 0.5, 1.0, 1.0, *[1 / stddev] * 3, True)
    assert_same_rows(
        forecasts.daily_change_normality(spark, folder_with(plant_readings=rows)),
        [expected],
    )


def test_mix_shift_lowers_overall_mean_while_each_nation_mean_rises(spark, folder_with):
    sales = [
        (0, 1, 100.0),
        (0, 1, 100.0),
        (1, 1, 10.0),
        (0, 3, 110.0),
        (1, 3, 11.0),
        (1, 3, 11.0),
        (9, 4, 5.0),
    ]
    data_dir = folder_with(
        nation=[{"n_name": "Dear"}, {"n_name": "Cheap"}],
        customer=[{"c_nationkey": 0}, {"c_nationkey": 1}],
        orders=[
            {
                "o_custkey": cust_key,
                "o_orderdate": datetime(2020, m, 1),
                "o_totalprice": p,
            }
            for cust_key, m, p in sales
        ],
    )
    expected = [
        ("Dear", "2020-01", 2, 200.0, 100.0, "Down", 2, 100.0, 210.0, 70.0),
        ("Cheap", "2020-01", 1, 10.0, 10.0, "Up", 1, 10.0, 210.0, 70.0),
        ("Dear", "2020-03", 1, 110.0, 110.0, "Down", 1, 110.0, 132.0, 44.0),
        ("Cheap", "2020-03", 2, 22.0, 11.0, "Up", 2, 11.0, 132.0, 44.0),
    ]
    assert_same_rows(orders.revenue_mix_trend(spark, data_dir), expected)
