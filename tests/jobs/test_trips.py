"""Tests for the bike-share jobs that cannot be expressed in SQL."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from millwright.plans import trips
from tests.brute_force import gamma_tail, mean_shift_labels
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rides(db) -> pd.DataFrame:
    return db.sql("SELECT DISTINCT * FROM trips").df()


@pytest.fixture(scope="module")
def timed(rides) -> pd.DataFrame:
    return rides.dropna(subset="tripduration")


def test_trip_day_clusters(run, rides):
    profiles = pd.crosstab(
        [rides.usertype, rides.starttime.dt.date],
        rides.starttime.dt.hour.rename("hour"),
    )
    centred = (profiles - profiles.mean()).to_numpy()
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(centred, full_matrices=False)[2][:2]
    ]
    scores = centred @ np.transpose(axes)
    result = run(trips.trip_day_clusters)
    assert_same_rows(
        result.iloc[:, :5],
        [
            (*key, total, *pc_scores)
            for (key, total), pc_scores in zip(profiles.sum(axis=1).items(), scores)
        ],
        rel=1e-7,
    )
    gaussian_baseline = (
        -math.log(2 * math.pi)
        - math.log(np.linalg.det(np.cov(scores.T, bias=True))) / 2
        - 1
    )
    assert result.log_density.mean() >= gaussian_baseline
    assert (
        result.probability.between(1 / 3, 1).all()
        and 2 <= result.cluster.nunique() <= 3
    )
    assert (result.groupby(["pc1", "pc2"]).log_density.nunique() == 1).all()


def test_commuter_route_compactness(run, timed):
    expected = []
    for route, rows in timed[timed.usertype == "Member"].groupby(trips.ROUTE):
        if len(rows) >= 25:
            points = np.column_stack(
                [
                    (rows.starttime.dt.hour * 60 + rows.starttime.dt.minute) / 10,
                    rows.tripduration / 60,
                ]
            )
            labels = mean_shift_labels(points, 5)
            largest_cluster = points[labels == np.bincount(labels).argmax()]
            expected.append(
                (
                    *route,
                    len(rows),
                    (
                        5 / largest_cluster.std(0).max()
                        if len(largest_cluster) >= max(25, 0.9 * len(rows))
                        else 0.0
                    ),
                )
            )
    assert_same_rows(run(trips.commuter_route_compactness), expected)


def test_duration_distribution_fit(run, timed):
    result = run(trips.duration_distribution_fit).sort_values("pct")
    assert len(result) == 4 * 99 * timed.usertype.nunique()
    for (user_type, family), rows in result.groupby(["usertype", "family"]):
        x = timed.tripduration[
            (timed.usertype == user_type) & (timed.tripduration > 0)
        ].to_numpy()
        a, b, cdf = {
            "normal": (x.mean(), x.std(), lambda q, a, b: NormalDist(a, b).cdf(q)),
            "lognormal": (
                np.log(x).mean(),
                np.log(x).std(),
                lambda q, a, b: NormalDist(a, b).cdf(math.log(q)),
            ),
            "gamma": (
                x.mean() ** 2 / x.var(),
                x.var() / x.mean(),
                lambda q, a, b: 1 - gamma_tail(q / b, a),
            ),
            "rayleigh": (
                math.sqrt(np.mean(x**2) / 2),
                None,
                lambda q, a, b: 1 - math.exp(-((q / a) ** 2) / 2),
            ),
        }[family]
        actual = rows[["param1", "param2", "sample_q"]].assign(
            share=[cdf(q, a, b) for q in rows.fitted_q]
        )
        assert_same_rows(
            actual,
            [(a, b, np.percentile(x, pct), pct / 100) for pct in range(1, 100)],
            ordered=True,
        )


def test_duration_rank_tests(run, timed):
    expected = []
    for station_id, rows in timed.groupby("from_station_id"):
        x = rows.tripduration
        is_member = rows.usertype == "Member"
        n1 = is_member.sum()
        n2 = (~is_member).sum()
        n = len(rows)
        ties = x.value_counts()
        if n1 and n2:
            u = x.rank()[is_member].sum() - n1 * (n1 + 1) / 2
            z = (u - n1 * n2 / 2) / math.sqrt(
                n1 * n2 / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1)))
            )
            ecdf_diff = np.abs(
                np.searchsorted(np.sort(x[is_member]), x, "right") / n1
                - np.searchsorted(np.sort(x[~is_member]), x, "right") / n2
            )
            expected.append(
                (
                    station_id,
                    n1,
                    n2,
                    u,
                    z,
                    math.erfc(abs(z) / math.sqrt(2)),
                    ecdf_diff.max(),
                )
            )
    assert_same_rows(run(trips.duration_rank_tests), expected)


def test_bootstrap_mean_interval(run, timed):
    result = run(trips.bootstrap_mean_interval).set_index("usertype")
    rng = np.random.default_rng(1)
    for user_type, x in timed.groupby("usertype").tripduration:
        row = result.loc[user_type]
        std_error = x.std(ddof=0) / math.sqrt(len(x))
        values = x.to_numpy()
        ci_bounds = np.percentile(
            [rng.choice(values, len(x)).mean() for _ in range(5_000)], [2.5, 97.5]
        )
        assert (row.n, row["mean"]) == approx(
            (len(x), x.mean())
        ) and row.std_error == approx(std_error, rel=0.1)
        assert [row.ci_low, row.ci_high] == approx(ci_bounds, abs=0.5 * std_error)


def test_permutation_test(run, timed):
    a, b = (
        timed.tripduration[timed.gender == gender].to_numpy()
        for gender in ("Female", "Male")
    )
    pooled = np.append(a, b)
    rng = np.random.default_rng(1)
    p_value = np.mean(
        [rng.permutation(pooled)[: len(a)].sum() >= a.sum() for _ in range(20_000)]
    )
    (row,) = run(trips.permutation_test).itertuples(index=False)
    assert row[:4] == approx(
        (len(a), len(b), a.mean() - b.mean(), 10_000)
    ) and row.p_value == approx(p_value, abs=0.025)


def test_duration_normality(run, timed):
    expected = []
    for user_type, durations in (
        timed[timed.tripduration > 0].groupby("usertype").tripduration
    ):
        x = np.log(np.sort(durations))
        n = len(durations)
        z = (x - x.mean()) / x.std()
        cdf = np.array([NormalDist(x.mean(), x.std(ddof=1)).cdf(v) for v in x])
        expected.append(
            (
                user_type,
                n,
                np.mean(z**3),
                np.mean(z**4) - 3,
                np.abs(cdf - (np.arange(n) + 0.5) / n).max() + 0.5 / n,
            )
        )
    assert_same_rows(
        run(trips.duration_normality).drop(columns=["k2", "k2_p"]), expected
    )
