"""Test jobs on edge cases that the shared test tables do not cover: malformed rows, ties and degenerate inputs.

All documents, files and messages here are synthetic, and many are intentionally corrupted.
"""

import json
import math
from datetime import date, datetime

import pytest

from millwright.plans import claim_models, claim_statistics, text_models, vectors
from millwright.plans.catalog import JOBS
from tests.support import assert_same_rows, connect_duckdb, get_reference_sql

FEATURE = {"featureGroupType": "ENGINE", "engineerDescription": "V6"}
BUILD = {
    "vin": "V",
    "year": 2020,
    "invoice": {"orders": [{"orderCode": "A"}, None]},
    "features": [FEATURE, None, {}],
}
BUILD_DOCUMENTS = [
    json.dumps({"buildData": BUILD}, indent=2),
    json.dumps({"buildData": BUILD}) + " trailing",
    json.dumps({"buildData": BUILD}) * 2,
    json.dumps({"buildData": BUILD})[:-1],
    json.dumps([{"buildData": BUILD}]),
    json.dumps(
        {
            "buildData": BUILD
            | {"year": "soon", "dealer": "none", "configuration": {"radio": []}}
        }
    ),
    json.dumps({"buildData": BUILD | {"features": "none"}}),
    json.dumps({"buildData": None}),
    str({"buildData": {"features": [FEATURE]}}),
    "",
]

MESSAGE = {
    "text": "Quorvane \N{GRINNING FACE}",
    "lang": "en",
    "retweeted": False,
} | dict.fromkeys("abcdefgh")
FEED_LINES = [
    json.dumps(MESSAGE),
    json.dumps(MESSAGE, ensure_ascii=False),
    json.dumps(MESSAGE | {"text": "quorvane as text", "retweeted": "false"}),
    json.dumps(MESSAGE | {"text": "quorvane twice"}) * 2,
    json.dumps(MESSAGE | {"text": None}),
    json.dumps([MESSAGE]),
    "null",
]

FILES = {
    "shipments": [
        "",
        "SUPP_NO",
        "Ordered Qty,ACTUAL_DT\n-3,2022-02-30\n1.0,2022-02-28 x\n2147483648,2024-02-29\n,\n",
    ],
    "case_counts": [
        'P,C,Lat,Long,2/1/20,2/2/2020\r\n,"A, B",0,0,1.5,7\r\nshort,"A, B",0,0,4\r\nx,,0,0,9,9\r\ny',
        None,
    ],
    "broadcast": [
        "h\n1|C| COM |99:99:99.9|x\n1|C|d| COM |99:99:99.9\n2|C|d|com|1:00:00\n3||d|COM|00:00:01\n4|Z|d||"
    ],
    "friends": ["Al\n,Herons,Bo\n Bo , , Al,,Bo\nCy,Otters,Bo ,Bo,\t\nCy,Herons\r\n"],
    "genomes": [
        "no header\n>\n>a  b \r\n"
        + "gg\nt" * 30
        + "\n>c\n"
        + "GGTNAC" * 25
        + "TAA"
        + "CCC" * 50
        + "A"
    ],
    "tagged_news": ["A\tX\r\nB\tY\r\n\tX\nC\tX\tX\nO\tO\nD\t\nE\to"],
    "review_dumps": [
        "\r\n\r\nreview/score: 3\r\n: x\r\nreview/helpfulness: 3/4\r\n\r\n \nreview/helpfulness: 1/0\nreview/time: -5"
    ],
    "labor_series": [
        '{"Results": {"series": [null, {"data": [{"year": "2020", "period": "M04"}, {"year": "20"}]}]}}'
    ],
}
FILE_ROWS = [
    {"folder": folder, "file_name": "f.x", "body": body}
    for folder, bodies in FILES.items()
    for body in bodies
]

TEXTS = [
    "",
    " \t\n",
    "ÉTÉ été x² under_score",
    "\U0001d49cｚ ｚ\U0001d49c",
    "it's'a/c\x0bGREAT,great",
]

# The first two users are orthogonal, the third has negative similarity to the first, and the last is a zero vector.
SIGNED_SCORES = [
    [1, 1, None, None, 2],
    [1, -1, 5, None],
    [-2, None, None, 4],
    [None, None, 3, 0, None, 1],
    [0, 0],
]

CASES = {
    "build_records": (
        [{"doc": doc} for doc in BUILD_DOCUMENTS],
        "flatten_build_records equipment_pivot",
    ),
    "feed_lines": ([{"line": line} for line in FEED_LINES], "stream_feed_originals"),
    "landed_files": (
        FILE_ROWS,
        """shipments_to_parquet case_counts_daily broadcast_commercial_ratio friend_affiliations sequence_composition
        sequence_peptides entity_counts review_dump_load labor_series_load""",
    ),
    "documents": ([{"text": text} for text in TEXTS], "word_count anagram_groups"),
    "claims": (
        [{"contdesc": text} for text in TEXTS],
        "complaint_text_clean complaint_tfidf",
    ),
    "citations": (
        [
            {
                "fiscal_year": 2015,
                "issue_date": issue_date,
                "plate_type": plate_type,
                "registration_state": "All",
            }
            for issue_date, plate_type in [
                ("01/01/2014", "All"),
                ("01/02/2014", "PAS"),
                ("12/31/2017", None),
                ("02/29/2015", "x"),
            ]
        ],
        "citations_clean_publish citation_crosstab_margins",
    ),
    "events": (
        [
            {"user_id": 1, "ts": datetime(2023, 11, 5, hour, 30)}
            for hour in (4, 5, 5, 6, 7)
        ],
        "event_local_calendar",
    ),
    "reviews": (
        [
            {
                "user_id": user,
                "product_id": product,
                "score": score,
                "review_time": datetime(2020, 1, 1),
            }
            for user, scores in enumerate(SIGNED_SCORES)
            for product, score in enumerate(scores)
        ],
        "recommend_by_users",
    ),
    "embeddings": (
        [
            {"embedding": v, "label": 1}
            for v in ([0.0] * 64, [0.0] * 64, [1.0] * 63, [math.nan] * 64, [1.0] * 64)
        ],
        "knn_vote",
    ),
}


@pytest.mark.parametrize(
    ("table", "name"),
    [
        (table, name)
        for table, (_, job_names) in CASES.items()
        for name in job_names.split()
    ],
)
def test_job_matches_reference_sql_on_edge_cases(spark, folder_with, table, name):
    input_dir = folder_with(**{table: CASES[table][0]})
    assert_same_rows(
        JOBS[name](spark, input_dir),
        connect_duckdb(input_dir).sql(get_reference_sql(JOBS[name])),
    )


def test_regressions_handle_too_few_claims(spark, folder_with):
    claim = dict.fromkeys(claim_statistics.MEASURES, 1) | {"ro_dt": date(2020, 1, 1)}
    input_dir = folder_with(claims=[claim] * 9)
    assert claim_statistics.claim_amount_ols(spark, input_dir).isEmpty()
    assert claim_statistics.learning_curve(spark, input_dir).dropna().isEmpty()
    assert_same_rows(
        claim_statistics.claim_amount_regressors(spark, input_dir).drop("model"),
        [(9, 0, *[None] * 4)] * 5,
    )


def test_classifiers_handle_all_negative_labels(spark, folder_with):
    input_dir = folder_with(
        claims=[
            dict.fromkeys(claim_statistics.MEASURES, i) | {"final_target": 0}
            for i in range(6)
        ]
    )
    assert_same_rows(
        claim_models.ensemble_vote_stack(spark, input_dir).select(
            "hard_vote", "stacked"
        ),
        [(0, 0.0)] * 6,
    )


def test_clustering_handles_fewer_distinct_rows_than_clusters(spark, folder_with):
    input_dir = folder_with(
        claims=[
            {"contdesc": text} for text in ("brake noise", "Noise, brake", "leak", None)
        ],
        embeddings=[
            {"embedding": [float(i % 2)] * 64, "label": i % 2} for i in range(4)
        ],
    )
    assert_same_rows(
        text_models.complaint_clusters(spark, input_dir)
        .groupBy("cluster", "distance")
        .count()
        .drop("cluster"),
        [(0.0, 2), (0.0, 1)],
    )
    scores_df = (
        vectors.cluster_count_selection(spark, input_dir, counts=[3])
        .drop("vec_id", "cluster")
        .distinct()
    )
    assert_same_rows(scores_df, [(3, 0.0, 1.0, 1.0)])
