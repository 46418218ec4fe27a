"""Check the statistical jobs on claims and citations against textbook formulas in NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from millwright.plans import citations, claim_features, claim_statistics, reliability
from millwright.plans.inputs import AMOUNT, AMOUNT_FEATURES, MEASURES
from millwright.plans.inputs_sql import CLAIMS, ISSUE_DATE, VEHICLES
from millwright.plans.reliability_sql import VEHICLE_LIFETIMES
from tests.brute_force import (
    anova_f,
    binomial_tail,
    distances,
    gamma_tail,
    r2,
    t_two_sided_p_value,
    add_intercept,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def claims(db) -> pd.DataFrame:
    rows = db.sql(
        f"FROM {CLAIMS} LEFT JOIN {VEHICLES} USING (vin_sk) ORDER BY ro_dt, clm_sk"
    ).df()
    return rows.astype(dict.fromkeys([*MEASURES, "final_target"], float)).assign(
        older=rows.ro_dt < "2022-01-01"
    )


@pytest.fixture(scope="module")
def measured(claims) -> pd.DataFrame:
    return claims.dropna(subset=MEASURES)


@pytest.fixture(scope="module")
def reviewed(measured) -> pd.DataFrame:
    return measured[measured.final_target.isin([0, 1])]


def _build_regression_inputs(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return add_intercept(rows[AMOUNT_FEATURES]), rows[AMOUNT].to_numpy()


def test_claim_amount_summary(run, claims):
    groups = claims.dropna(subset=AMOUNT).groupby("fail_part_no")[AMOUNT]
    result = run(claim_statistics.claim_amount_summary).set_index("fail_part_no")
    assert_same_rows(result.iloc[:, :8].reset_index(), groups.describe().reset_index())
    for part, x in groups:
        row = result.loc[part]
        z = (x - x.mean()) / (x.std(ddof=0) if x.nunique() > 1 else math.nan)
        assert (row.skewness, row["kurtosis"]) == approx(
            ((z**3).mean(), (z**4).mean() - 3), nan_ok=True, abs=1e-9
        )
        assert math.isnan(row.k2) == (len(x) < 20 or x.nunique() == 1)
        if x.nunique() > 1:
            assert t_two_sided_p_value(
                (row.ci_high - x.mean()) / x.sem(), len(x) - 1
            ) == approx(0.05)
            assert row.ci_low + row.ci_high == approx(2 * x.mean())


def test_claim_approx_summary(run, db):
    rows = db.sql(
        f"SELECT year(ro_dt) AS ro_year, vin_sk, {AMOUNT} FROM claims WHERE ro_dt IS NOT NULL"
    ).df()
    result = run(claim_statistics.claim_approx_summary).set_index("ro_year")
    assert result.row_qty.to_dict() == rows.ro_year.value_counts().to_dict()
    for year, year_rows in rows.groupby("ro_year"):
        assert result.vehicle_qty[year] == approx(
            year_rows.vin_sk.nunique(), rel=0.05, abs=2
        )
        amounts = year_rows[AMOUNT].dropna()
        for pct in (50, 90, 99):
            estimate = result[f"p{pct}"][year]
            assert (
                (amounts < estimate).mean() - 0.005
                <= pct / 100
                <= (amounts <= estimate).mean() + 0.005
            )


def test_symptom_chi_square(run, claims):
    observed = pd.crosstab(claims.mdl_nm, claims.symp_class_nm)
    expected = (
        np.outer(observed.sum(axis=1), observed.sum()) / observed.to_numpy().sum()
    )
    chi2 = ((observed - expected) ** 2 / expected).to_numpy().sum()
    dof = math.prod(n - 1 for n in observed.shape)
    cells = zip(observed.stack().items(), expected.ravel())
    rows = [
        (*cell, qty, expected_qty, chi2, dof, gamma_tail(chi2 / 2, dof / 2))
        for (cell, qty), expected_qty in cells
    ]
    assert_same_rows(run(claim_statistics.symptom_chi_square), rows)


def test_safety_binomial_test(run, claims):
    rows = claims.dropna(subset=["fail_part_no", "final_target"])
    rate = rows.final_target.mean()
    counts = rows.groupby("fail_part_no").final_target.agg(["size", "sum"]).astype(int)
    expected = [
        (part, n, k, rate, binomial_tail(k, n, rate))
        for part, n, k in counts.itertuples()
    ]
    assert_same_rows(run(claim_statistics.safety_binomial_test), expected)


def test_claim_amount_ols(run, measured):
    x, y = _build_regression_inputs(measured)
    coefs, sse = np.linalg.lstsq(x, y)[:2]
    dof = len(y) - 6
    std_errors = np.sqrt(sse / dof * np.square(np.linalg.pinv(x)).sum(1))
    result = run(claim_statistics.claim_amount_ols)
    estimates = zip(["intercept", *AMOUNT_FEATURES], coefs, std_errors)
    expected = [
        (
            term,
            c,
            se,
            c / se,
            t_two_sided_p_value(c / se, dof),
            len(y),
            r2(y, x @ coefs),
        )
        for term, c, se in estimates
    ]
    assert_same_rows(result.drop(columns=["ci_low", "ci_high"]), expected, rel=1e-7)
    assert [
        t_two_sided_p_value(t, dof)
        for t in (result.ci_high - result.ci_low) / 2 / result.std_error
    ] == approx([0.05] * 6)


def test_regression_outliers(run, measured):
    x, y = _build_regression_inputs(measured)
    residual = y - x @ np.linalg.lstsq(x, y)[0]
    leverage = np.square(np.linalg.qr(x)[0]).sum(1)
    studentized = residual / np.sqrt(
        (residual @ residual - residual**2 / (1 - leverage))
        / (len(y) - 7)
        * (1 - leverage)
    )
    is_outlier = [
        abs(t) > 3 and len(y) * t_two_sided_p_value(t, len(y) - 7) < 0.05
        for t in studentized
    ]
    assert_same_rows(
        run(claim_statistics.regression_outliers),
        zip(measured.clm_sk, residual, leverage, studentized, is_outlier),
        rel=1e-6,
    )


@pytest.mark.parametrize("threshold", [10, 3])
def test_vif_prune(run, measured, threshold):
    remaining = measured[MEASURES]
    expected = []
    while True:
        vif = pd.Series(
            {
                c: remaining[c]
                @ remaining[c]
                / np.linalg.lstsq(remaining.drop(columns=c), remaining[c])[1][0]
                for c in remaining
            }
        )
        if vif.max() <= threshold:
            break
        expected.append((vif.idxmax(), len(expected) + 1, vif.max()))
        remaining = remaining.drop(columns=vif.idxmax())
    expected += [(name, None, value) for name, value in vif.items()]
    assert_same_rows(
        run(claim_statistics.vif_prune, threshold=threshold), expected, rel=1e-8
    )


def test_mileage_curve_fit(run, claims):
    claims_by_model = claims[
        (claims.days_to_fail > 0) & claims.miles_to_fail.between(1, 999_998)
    ].groupby("mdl_nm")
    result = run(claim_statistics.mileage_curve_fit)
    assert len(result) == claims_by_model.ngroups
    for model, n, a, b, rmse in result.itertuples(index=False):
        x, y = (
            claims_by_model.get_group(model)[["days_to_fail", "miles_to_fail"]]
            .to_numpy()
            .T
        )
        residuals = y - a * x**b
        assert (n, rmse) == approx((len(x), math.sqrt(np.mean(residuals**2))))
        gauss_newton_step = np.linalg.lstsq(
            np.column_stack([a * x**b, a * x**b * np.log(x)]), residuals
        )[0]
        assert gauss_newton_step == approx([0, 0], abs=1e-9)


def test_mileage_local_trend(run, claims):
    x, y = claims[["days_to_fail", "miles_to_fail"]].dropna().to_numpy().T
    huber_coefs = np.polyfit(x, y, 1)
    for _ in range(200):
        abs_residuals = np.abs(y - np.polyval(huber_coefs, x))
        huber_coefs = np.polyfit(
            x,
            y,
            1,
            w=np.sqrt(
                np.minimum(1, 1.345 * np.median(abs_residuals) / 0.6745 / abs_residuals)
            ),
        )
    expected = []
    for day in range(0, 2001, 100):
        bandwidth = np.sort(np.abs(x - day))[math.ceil(2 * len(x) / 3) - 1]
        weights = np.maximum(1 - (np.abs(x - day) / bandwidth) ** 3, 0) ** 3
        expected.append(
            (
                day,
                np.polyval(np.polyfit(x, y, 1, w=np.sqrt(weights)), day),
                np.polyval(huber_coefs, day),
            )
        )
    assert_same_rows(run(claim_statistics.mileage_local_trend), expected, rel=1e-7)


def test_claim_amount_regressors(run, measured):
    train = measured[measured.older]
    test = measured[~measured.older]
    mean = train[AMOUNT_FEATURES].mean()
    std = train[AMOUNT_FEATURES].std(ddof=0)
    x = ((train[AMOUNT_FEATURES] - mean) / std).to_numpy()
    y = train[AMOUNT].to_numpy()
    gram = x.T @ x / len(x)
    cov_xy = x.T @ y / len(x)
    expected = []
    for model, (l1, l2) in {
        "baseline": (1e12, 0),
        "linear": (0, 0),
        "ridge": (0, 1),
        "lasso": (1, 0),
        "elastic_net": (0.5, 0.5),
    }.items():
        weights = np.zeros(5)
        for _ in range(40_000):
            updated_weights = weights - 0.2 * (gram @ weights - cov_xy + l2 * weights)
            weights = np.sign(updated_weights) * np.maximum(
                np.abs(updated_weights) - 0.2 * l1, 0
            )
        predicted = (
            y.mean() + ((test[AMOUNT_FEATURES] - mean) / std).to_numpy() @ weights
        )
        errors = np.abs(test[AMOUNT] - predicted)
        metrics = (
            errors.mean(),
            math.sqrt(np.mean(errors**2)),
            errors.max(),
            r2(test[AMOUNT].to_numpy(), predicted),
        )
        expected.append((model, len(train), len(test), *metrics))
    assert_same_rows(run(claim_statistics.claim_amount_regressors), expected, rel=1e-7)


def test_learning_curve(run, measured):
    x, y = _build_regression_inputs(measured[measured.older])
    test_x, test_y = _build_regression_inputs(measured[~measured.older])
    expected = []
    for step in range(20):
        n = len(y) * (19 + 9 * step) // 190
        coefs = np.linalg.lstsq(x[:n], y[:n])[0]
        expected.append((step, n, r2(y[:n], x[:n] @ coefs), r2(test_y, test_x @ coefs)))
    assert_same_rows(run(claim_statistics.learning_curve), expected, rel=1e-7)


def test_feature_scores(run, reviewed):
    classes = reviewed.groupby("final_target")
    scores = []
    for name in MEASURES:
        f = anova_f([values.to_numpy() for _, values in classes[name]])
        expected = reviewed[name].sum() * classes.size() / len(reviewed)
        chi2 = (
            ((classes[name].sum() - expected) ** 2 / expected).sum()
            if reviewed[name].min() >= 0
            else None
        )
        scores.append(
            (name, f, t_two_sided_p_value(math.sqrt(f), len(reviewed) - 2), chi2)
        )
    ranked = [
        (*row, rank, rank <= 4)
        for rank, row in enumerate(sorted(scores, key=lambda row: -row[1]), start=1)
    ]
    assert_same_rows(run(claim_features.feature_scores), ranked, rel=1e-7)


def test_recursive_feature_elimination(run, reviewed):
    standardized = (reviewed[MEASURES] - reviewed[MEASURES].mean()) / reviewed[
        MEASURES
    ].std(ddof=0)
    expected = []
    for ranking in (4, 3, 2, 1):
        x = add_intercept(standardized)
        weights = np.zeros(x.shape[1])
        penalty = np.diag([0] + [1] * standardized.shape[1])
        for _ in range(200):
            p = 1 / (1 + np.exp(-x @ weights))
            gradient = x.T @ (p - reviewed.final_target.to_numpy()) + penalty @ weights
            weights -= 0.3 * np.linalg.solve(
                x.T * (p * (1 - p)) @ x + penalty, gradient
            )
        coefs = pd.Series(weights[1:], standardized.columns)
        cols_to_drop = list(coefs.index) if ranking == 1 else [coefs.abs().idxmin()]
        expected += [(name, ranking, coefs[name]) for name in cols_to_drop]
        standardized = standardized.drop(columns=cols_to_drop)
    assert_same_rows(
        run(claim_features.recursive_feature_elimination), expected, rel=1e-7
    )


def test_impute_claim_measures(run, claims):
    observed = claims[AMOUNT_FEATURES[:4]].replace(
        {"miles_to_fail": {999_999: math.nan}}
    )
    missing_mask = observed.isna().to_numpy()
    values = observed.fillna(observed.mean()).to_numpy()
    for column in [0, 1, 2, 3] * 10:
        predictors = add_intercept(np.delete(values, column, axis=1))
        is_missing = missing_mask[:, column]
        values[is_missing, column] = (
            predictors[is_missing]
            @ np.linalg.lstsq(predictors[~is_missing], values[~is_missing, column])[0]
        )
    assert_same_rows(
        run(claim_features.impute_claim_measures),
        zip(claims.clm_sk, *values.T, missing_mask.sum(1)),
        rel=1e-8,
    )


def test_smote_safety_claims(run, reviewed):
    minority = reviewed[reviewed.final_target == 1].set_index("clm_sk")[MEASURES]
    result = run(claim_features.smote_safety_claims)
    assert sorted(result.sample_no) == list(
        range(1, len(reviewed) - 2 * len(minority) + 1)
    )
    base = minority.loc[result.base_clm_sk].to_numpy()
    neighbor = minority.loc[result.neighbor_clm_sk].to_numpy()
    fifth_neighbor_dist = pd.Series(
        np.sort(distances(minority.to_numpy(), minority.to_numpy()))[:, 5],
        minority.index,
    )
    assert (
        np.linalg.norm(neighbor - base, axis=1)
        <= fifth_neighbor_dist[result.base_clm_sk] * (1 + 1e-12)
    ).all()
    assert (
        result.base_clm_sk != result.neighbor_clm_sk
    ).all() and result.base_clm_sk.nunique() == len(minority)
    assert np.allclose(
        np.stack(result.features), base + result[["gap"]].to_numpy() * (neighbor - base)
    )
    assert result.gap.between(0, 1).all() and result.gap.mean() == approx(0.5, abs=0.05)


def test_stratified_split_folds(run, claims):
    result = run(claim_features.stratified_split_folds)
    assert sorted(result.clm_sk) == sorted(claims.dropna(subset="symp_class_nm").clm_sk)
    assert (result.fold.isna() == (result.split == "test")).all()
    for _, rows in result.groupby("symp_class_nm"):
        assert (rows.split == "test").sum() == math.floor(0.2 * len(rows) + 0.5)
        assert np.ptp(rows.fold.value_counts().reindex(range(5), fill_value=0)) <= 1
    assert (
        0.16
        <= (result.nsmallest(len(result) // 2, "clm_sk").split == "test").mean()
        <= 0.24
    )


def test_weibull_mle(run, db, claims):
    cutoff = claims.ro_dt.max()
    sale_dates = (
        db.sql(f"SELECT vin_sk, rtl_sls_dt FROM vehicles WHERE rtl_sls_dt < '{cutoff}'")
        .df()
        .set_index("vin_sk")
        .rtl_sls_dt
    )
    repairs = claims.assign(
        days=(claims.ro_dt - claims.vin_sk.map(sale_dates)).dt.days
    ).query("days > 0")
    result = run(reliability.weibull_mle).set_index("fail_part_no")
    for part, rows in repairs.groupby("fail_part_no"):
        failure_times = rows.groupby("vin_sk").days.min()
        assert (part in result.index) == (failure_times.nunique() >= 3)
        if part in result.index:
            failures, suspensions, shape, scale, within_warranty, b10 = result.loc[part]
            ages = (
                np.append(
                    failure_times,
                    (cutoff - sale_dates.drop(failure_times.index)).dt.days,
                )
                / scale
            )
            assert (failures, failures + suspensions, failures) == approx(
                (len(failure_times), len(sale_dates), (ages**shape).sum())
            )
            assert failures / shape + np.log(failure_times / scale).sum() == approx(
                ages**shape @ np.log(ages)
            )
            assert (within_warranty, b10) == approx(
                (
                    1 - math.exp(-((1095 / scale) ** shape)),
                    scale * (-math.log(0.9)) ** (1 / shape),
                )
            )


def test_vehicle_age_tests(run, db):
    ages = db.sql(
        f"SELECT plate_type, year({ISSUE_DATE}) - vehicle_year AS age FROM citations "
        "WHERE vehicle_year BETWEEN 1 AND 2018 AND age >= 0"
    ).df()
    a, b = (
        ages.age[ages.plate_type == plate_type].to_numpy(float)
        for plate_type in ("PAS", "COM")
    )
    f = anova_f([np.abs(x - np.median(x)) for x in (a, b)])
    squared_se = np.array([x.var(ddof=1) / len(x) for x in (a, b)])
    t = (a.mean() - b.mean()) / math.sqrt(squared_se.sum())
    dof = squared_se.sum() ** 2 / (squared_se**2 / [len(a) - 1, len(b) - 1]).sum()
    expected = (
        len(a),
        len(b),
        a.mean(),
        b.mean(),
        f,
        t_two_sided_p_value(math.sqrt(f), len(a) + len(b) - 2),
        t,
        dof,
        t_two_sided_p_value(t, dof),
    )
    assert_same_rows(run(citations.vehicle_age_tests), [expected])


def test_model_life_curves(run, db):
    result = run(reliability.model_life_curves)
    lifetimes_by_model = db.sql(f"FROM {VEHICLE_LIFETIMES}").df().groupby("mdl_nm")
    assert len(result) == 7 * lifetimes_by_model.ngroups and result.converged.all()
    for row in result.itertuples():
        vehicles = lifetimes_by_model.get_group(row.mdl_nm)
        ages = vehicles.dtf / row.scale
        assert (ages**row.shape).sum() == approx(vehicles.failed.sum())
        assert row.failures / row.shape + np.log(ages[vehicles.failed]).sum() == approx(
            ages**row.shape @ np.log(ages)
        )
        assert row.probability == approx(
            1 - math.exp(-((row.time / row.scale) ** row.shape))
        )


def test_component_amount_anova(run, claims):
    expected = []
    for part, rows in claims.dropna(subset=[AMOUNT, "mdl_nm"]).groupby("fail_part_no"):
        groups = [amounts.to_numpy() for _, amounts in rows.groupby("mdl_nm")[AMOUNT]]
        expected.append(
            (
                part,
                len(groups) - 1,
                len(rows) - len(groups),
                anova_f(groups) if 1 < len(groups) < len(rows) else None,
            )
        )
    assert_same_rows(
        run(claim_statistics.component_amount_anova).drop(columns="p_value"),
        expected,
        rel=1e-7,
    )


def test_claim_formula_regression(run, measured):
    rows = measured.dropna(subset="mdl_nm")
    design = pd.get_dummies(
        rows[["labor_hours", "mdl_nm"]], drop_first=True, dtype=float
    )
    expected = zip(
        ["intercept", *design], np.linalg.lstsq(add_intercept(design), rows[AMOUNT])[0]
    )
    assert_same_rows(
        run(claim_statistics.claim_formula_regression)[["term", "coef"]],
        expected,
        rel=1e-7,
    )
