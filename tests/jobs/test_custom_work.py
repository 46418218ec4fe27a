"""Check jobs built on table functions, custom aggregations and locality-sensitive hashing against plain Python."""

import math
from itertools import combinations

import numpy as np
from pytest import approx

from millwright.plans import claim_models, claim_statistics, genomes, readings
from millwright.plans.inputs import MEASURES
from millwright.plans.inputs_sql import COMPLETE_CLAIMS, READINGS
from tests.brute_force import alignment_runs, distances
from tests.support import assert_same_rows


def test_sequence_alignment_steps(run, db):
    expected = []
    for file_id, body in db.sql(
        "SELECT file_id, body FROM landed_files WHERE folder = 'genomes'"
    ).fetchall():
        records = f"\n{body or ''}".split("\n>")[1:]
        sequences = [
            "".join(record.partition("\n")[2].split()).upper() for record in records
        ]
        for (i, a), (j, b) in combinations(enumerate(sequences, 1), 2):
            expected += [(file_id, i, j, *step) for step in alignment_runs(a, b)]
    assert (
        sorted(run(genomes.sequence_alignment_steps).itertuples(index=False, name=None))
        == sorted(expected)
        != []
    )


def test_meter_load_duration(run, db):
    finite_readings_sql = f"FROM {READINGS} WHERE isfinite(value)"
    meters = db.sql(
        f"SELECT meter_id, list(value ORDER BY value DESC) {finite_readings_sql} GROUP BY meter_id"
    )
    expected = [
        (
            meter,
            pct,
            len(values),
            values[max(1, math.ceil(pct * len(values) / 100)) - 1],
        )
        for meter, values in meters.fetchall()
        for pct in range(0, 101, 5)
    ]
    assert_same_rows(run(readings.meter_load_duration), expected, rel=0.0051)


def test_load_duration_is_independent_of_block_size(spark, run, data_dir):
    large_block_session = spark.newSession()
    large_block_session.conf.set("spark.millwright.minBlockRows", 1 << 30)
    assert_same_rows(
        readings.meter_load_duration(large_block_session, data_dir),
        run(readings.meter_load_duration),
        rel=0,
    )


def test_typical_amount_uses_custom_statistic(run):
    result = run(
        claim_statistics.component_typical_amount,
        statistic=lambda amounts, qty: amounts.repeat(qty).median(),
    )
    assert result.typical_amt.to_numpy() == approx(result.median_amt.to_numpy())


def test_claim_neighbor_triage(run, db):
    claims = db.sql(f"FROM {COMPLETE_CLAIMS} ORDER BY clm_sk").df()
    reviewed = claims[claims.final_target.isin([0, 1])]
    open_claims = claims[claims.final_target.isna()]
    feature_std = reviewed[MEASURES].to_numpy(float).std(0)
    distance_matrix = distances(
        *[
            subset[MEASURES].to_numpy(float) / feature_std
            for subset in (open_claims, reviewed)
        ]
    )
    result = run(claim_models.claim_neighbor_triage).sort_values("clm_sk")
    neighbor_indices = np.searchsorted(reviewed.clm_sk, np.stack(result.neighbor_ids))
    exact_distances = np.take_along_axis(distance_matrix, neighbor_indices, 1)
    assert list(result.clm_sk) == list(open_claims.clm_sk) and all(
        len(set(row)) == 5 for row in neighbor_indices
    )
    assert np.allclose(np.stack(result.distances), exact_distances, atol=1e-6)
    assert (exact_distances <= np.sort(distance_matrix)[:, [4]] + 1e-9).mean() >= 0.9
    positive_votes = reviewed.final_target.to_numpy(int)[neighbor_indices].sum(1)
    assert list(result.predicted) == list(positive_votes > 2) and list(
        result.votes
    ) == list(np.maximum(positive_votes, 5 - positive_votes))
