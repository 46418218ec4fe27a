"""Curve fitting: polynomial, non-linear, local and robust regression."""

import inspect
import math
from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from fractions import Fraction
from itertools import batched, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    nanvl,
    nullifzero,
    reverse,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from millwright.columns import ColumnLike, Names, as_column, as_list
from millwright.functions.conditional import present
from millwright.functions.nested import array_literal
from millwright.functions.numbers import clip
from millwright.functions.vectors import double_array, rowwise
from millwright.operators.aggregates import group_aggregate
from millwright.operators.lookup import join_group_stats
from millwright.operators.quantiles import select_quantile
from millwright.operators.stats.moments import table_moments
from millwright.operators.windows import group_transform, value_ranks
from millwright.runtime import (
    bounded_iterations,
    create_local_df,
    checkpoint_to_parquet,
    task_count,
)

_MAX_STEPS = 200
_MAX_HUBER_STEPS = 2_000
_NEWTON_STEPS = 25
_POINT_BATCH_SIZE = 1 << 14
_MAX_POINTS_IN_MEMORY = 1 << 20
# The median absolute value of a standard normal variable.
_NORMAL_MEDIAN_DEVIATION = 0.6745


def _solve_polynomials(stats: np.ndarray, num_terms: int) -> np.ndarray:
    """For each row of ``polyfit`` aggregates, return r2 followed by the coefficients on the original x and y scales."""
    x_mean, x_scale, y_offset, sum_squares = stats[:, :4].T
    power_sums = stats[:, 4:-num_terms]
    cross_products = stats[:, -num_terms:]
    scaled_coefs = (
        np.linalg.pinv(power_sums[:, np.add.outer(range(num_terms), range(num_terms))])
        @ cross_products[:, :, None]
    )[:, :, 0]
    total_ss = sum_squares - cross_products[:, 0] ** 2 / power_sums[:, 0]
    r2 = 1 - (sum_squares - (scaled_coefs * cross_products).sum(1)) / np.where(
        total_ss > 0, total_ss, np.nan
    )
    coefs = [
        sum(
            scaled_coefs[:, k] * math.comb(k, j) * (-x_mean) ** (k - j) / x_scale**k
            for k in range(j, num_terms)
        )
        for j in range(num_terms)
    ]
    return np.column_stack([r2, coefs[0] + y_offset, *coefs[1:]])


def polyfit(df: DataFrame, x: str, y: str, degree: int, by: Names = ()) -> DataFrame:
    """Fit a least-squares polynomial per group, returning ``n``, ``coefs`` (constant term first) and ``r2``.

    ``r2`` is null when y is constant. Spark sums the powers of x, standardized for numerical stability. Only the small
    system of normal equations is solved in NumPy.
    """
    num_terms = degree + 1
    scaling_aggs = {
        "_centre": avg(x),
        "_unit": coalesce(nullifzero(stddev_pop(x)), lit(1.0)),
        "_base": F.min(y),
    }
    scaled_x = (col(x) - col("_centre")) / col("_unit")
    shifted_y = col(y).cast("double") - col("_base")
    power_sums = [F.sum(F.pow(scaled_x, k)) for k in range(2 * degree + 1)]
    cross_products = [F.sum(shifted_y * F.pow(scaled_x, k)) for k in range(num_terms)]
    stats = double_array(
        *map(F.min, scaling_aggs),
        F.sum(shifted_y * shifted_y),
        *power_sums,
        *cross_products,
    )
    r2 = nanvl(col("_fit")[0], lit(None).cast("double"))
    return (
        group_aggregate(
            group_transform(df.where(present(x, y)), by, **scaling_aggs),
            by,
            n=count("*"),
            _figures=stats,
        )
        .where(col("n") > degree)
        .withColumn(
            "_fit",
            rowwise(
                lambda rows: _solve_polynomials(rows, num_terms),
                "_figures",
                "array<double>",
            ),
        )
        .select(
            *as_list(by),
            "n",
            F.slice("_fit", 2, num_terms).alias("coefs"),
            r2.alias("r2"),
        )
    )


def polynomial_value(coefs: ColumnLike, x: ColumnLike) -> Column:
    """Evaluate a polynomial at ``x``, given its coefficients in increasing order of degree."""
    return aggregate(
        reverse(coefs), lit(0.0), lambda acc, coef: acc * as_column(x) + coef
    )


def curve_fit(
    df: DataFrame,
    y: str,
    model: Callable[..., Column],
    initial_params: Mapping[str, float],
) -> DataFrame:
    """Fit any ``model(**parameters)`` that returns a column expression by non-linear least squares.

    Each Levenberg-Marquardt step runs one aggregation over the table, using central differences for the derivatives.
    Returns a single row with the parameters, ``n``, ``rmse`` and ``converged``.
    """
    param_names = list(initial_params)

    def predict(params: np.ndarray) -> Column:
        return model(**dict(zip(param_names, map(float, params))))

    def compute_gram(params: np.ndarray) -> tuple[np.ndarray, int]:
        deltas = np.diag(1e-6 * np.maximum(np.abs(params), 1e-3))
        columns = [
            *[
                (predict(params + h) - predict(params - h)) / float(2 * h.sum())
                for h in deltas
            ],
            col(y) - predict(params),
        ]
        moments = table_moments(df.where(present(*columns)), columns)
        return (
            moments.scatter + moments.n * np.outer(moments.mean, moments.mean),
            moments.n,
        )

    params = np.array(list(initial_params.values()), float)
    damping = 1e-4
    converged = False
    gram, n = compute_gram(params)
    for _ in range(_MAX_STEPS if n and np.isfinite(gram).all() else 0):
        damped_hessian = gram[:-1, :-1] * (1 + damping * np.eye(len(param_names)))
        step = np.linalg.lstsq(damped_hessian, gram[:-1, -1])[0]
        if converged := bool(
            (np.abs(step) <= 1e-8 * np.maximum(np.abs(params), 1e-3)).all()
        ):
            break
        trial_gram, trial_n = compute_gram(params + step)
        if trial_n == n and trial_gram[-1, -1] <= gram[-1, -1]:
            params = params + step
            gram = trial_gram
            damping = damping / 10
        else:
            damping = max(damping * 10, 1e-3)
    rmse = math.sqrt(gram[-1, -1] / n) if n else None
    schema = (
        ", ".join(f"{name} double" for name in param_names)
        + ", n long, rmse double, converged boolean"
    )
    return create_local_df(df.sparkSession, [(*params, n, rmse, converged)], schema)


def _least_squares(
    predict: Callable[[np.ndarray], np.ndarray],
    y: np.ndarray,
    initial_params: np.ndarray,
) -> np.ndarray:
    """Run multi-start Levenberg-Marquardt on each row of ``y`` and return the best fit's parameters and SSE.

    The results are NaN unless the best fit converges. All runs iterate together, and a run is skipped once its series
    has finished or adjusting the damping can no longer change its parameters.
    """
    num_series, num_starts, num_params = initial_params.shape
    params, y, identity = (
        initial_params.reshape(-1, num_params).copy(),
        np.repeat(y, num_starts, axis=0),
        np.eye(num_params),
    )

    def compute_sse(residuals: np.ndarray) -> np.ndarray:
        return np.fmin(np.square(residuals).sum(1), np.inf)

    residuals = y - predict(params)
    sse = compute_sse(residuals)
    damping = np.full(len(params), 1e-2)
    can_improve = np.ones((num_series, num_starts), bool)
    sse_history = deque([sse.reshape(num_series, num_starts).copy()], maxlen=15)
    results = np.full((num_series, num_params + 1), np.nan)
    pending = np.ones(num_series, bool)

    def update_params(active: np.ndarray) -> None:
        current, targets = params[active], y[active]
        deltas = 1e-6 * np.maximum(np.abs(current), 1e-3)
        jacobian = np.stack(
            [
                (targets - predict(current - deltas * basis))
                - (targets - predict(current + deltas * basis))
                for basis in identity
            ],
            1,
        )
        norms = np.linalg.norm(jacobian, axis=2, keepdims=True)
        jacobian /= norms
        degenerate = ~((norms > 0) & (norms < np.inf))[:, :, 0]
        jacobian[degenerate] = np.nan_to_num(jacobian[degenerate])
        damped_hessian = (
            jacobian @ jacobian.transpose(0, 2, 1)
            + damping[active, None, None] * identity
        )
        step = (
            np.linalg.solve(damped_hessian, jacobian @ residuals[active, :, None])
            / norms
        )
        trial = current + 2 * deltas * np.nan_to_num(step[:, :, 0])
        trial_sse = compute_sse(trial_residuals := targets - predict(trial))
        improved = trial_sse < sse[active]
        accepted = active[improved]
        params[accepted], residuals[accepted], sse[accepted] = (
            trial[improved],
            trial_residuals[improved],
            trial_sse[improved],
        )
        can_improve.flat[active] = improved | (
            (damping[active] < 1e12) & (trial != current).any(1)
        )
        damping[active] = (damping[active] * np.where(improved, 0.2, 8)).clip(
            1e-12, 1e12
        )

    for iteration in range(1, 10 * _MAX_STEPS + 1):
        active, batch_size = np.flatnonzero(can_improve & pending[:, None]), max(
            _POINT_BATCH_SIZE // y.shape[1], 1
        )
        for offset in range(0, len(active), batch_size):
            update_params(active[offset : offset + batch_size])
        sse_history.append(current_sse := sse.reshape(num_series, num_starts).copy())
        converged = current_sse >= (1 - 1e-7) * sse_history[0] - 1e-20
        best_idx = current_sse.argmin(1) + num_starts * np.arange(num_series)
        finished = (
            pending
            & (iteration >= 15)
            & converged.flat[best_idx]
            & (converged.all(1) | (iteration >= _MAX_STEPS))
        )
        fitted = finished & (sse[best_idx] < np.inf)
        results[fitted] = np.column_stack(
            [params[best_idx[fitted]], sse[best_idx[fitted]]]
        )
        pending &= ~finished
        if not pending.any():
            break
    return results


def fit_curves(
    df: DataFrame,
    day: str,
    y: str,
    by: Names,
    model: Callable[..., np.ndarray],
    initial_params: (
        Mapping[str, float]
        | Callable[[np.ndarray, np.ndarray], Mapping[str, np.ndarray]]
    ),
) -> DataFrame:
    """Fit a NumPy ``model(day, ...)`` per group by least squares, returning ``n``, the parameters and ``sse``.

    Each group has one row per day, so its size is bounded by the date range. ``initial_params`` gives one or more
    initial guesses per parameter, or computes them from a group's days and values; every combination is tried. A group
    gets nulls if its fit fails or if ``model`` or ``initial_params`` raises a numeric error. Groups with the same days
    are batched into vectorized calls to ``model``, which receives each parameter as a column vector.
    """
    keys = as_list(by)
    param_names = list(inspect.signature(model).parameters)[1:]

    def fit_series(x: np.ndarray, values: np.ndarray, grids: np.ndarray) -> np.ndarray:
        try:
            with np.errstate(all="ignore"):
                return _least_squares(
                    lambda params: model(x, *params.T[:, :, None]), values, grids
                )
        except (ArithmeticError, ValueError):
            if len(values) == 1:
                return np.full((1, len(param_names) + 1), np.nan)
            return np.vstack(
                [
                    fit_series(x, *half)
                    for half in zip(np.array_split(values, 2), np.array_split(grids, 2))
                ]
            )

    def fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = np.full((len(batch), len(param_names) + 1), np.nan)
        buckets = defaultdict(list)
        for row_idx, points in enumerate(batch["_points"]):
            x, values = (
                field.to_numpy(zero_copy_only=False).astype(float)
                for field in points.values.flatten()
            )
            with suppress(ArithmeticError, ValueError):
                guesses = (
                    initial_params(x, values)
                    if callable(initial_params)
                    else initial_params
                )
                grid = np.array(
                    list(
                        product(*[np.atleast_1d(guesses[name]) for name in param_names])
                    ),
                    float,
                )
                buckets[x.tobytes(), len(grid)].append((row_idx, values, grid))
        for (x_bytes, num_starts), bucket in buckets.items():
            x = np.frombuffer(x_bytes).copy()
            for chunk in batched(
                bucket, max(_MAX_POINTS_IN_MEMORY // max(num_starts * len(x), 1), 1)
            ):
                row_indices, values, grids = map(np.array, zip(*chunk))
                results[row_indices] = fit_series(x, values, grids)
        result_arrays = [
            pa.array(column, pa.float64(), from_pandas=True) for column in results.T
        ]
        return pa.record_batch(
            [*batch.columns[:-1], batch["_points"].value_lengths(), *result_arrays],
            schema.names,
        )

    result_cols = [
        lit(None).cast("double").alias(name) for name in (*param_names, "sse")
    ]
    schema = df.select(*keys, lit(0).alias("n"), *result_cols).schema
    points = sort_array(collect_list(struct(day, y))).alias("_points")
    series_df = (
        df.where(present(day, y)).groupBy(*keys).agg(points).where(size("_points") > 0)
    )
    partitioned_df = series_df.repartitionByRange(
        task_count(df.sparkSession), xxhash64(col("_points")[day]), *keys
    )
    return partitioned_df.mapInArrow(lambda batches: map(fit_batch, batches), schema)


def _solve_power_law(
    x: np.ndarray, weights: np.ndarray, y: np.ndarray
) -> tuple[float, float]:
    """Return the weighted least-squares ``a`` and ``b`` of ``a * x^b``. Only b is searched, as a has a closed form."""
    log_mean = np.average(np.log(x), weights=weights)
    centred_logs = np.log(x) - log_mean

    def evaluate_exponent(b: float) -> tuple[float, float, float]:
        power = np.exp(b * centred_logs)
        a = (weights * y) @ power / (weights @ power**2)
        residuals = y - a * power
        return (
            weights @ residuals**2,
            a,
            -a * (weights * residuals) @ (power * centred_logs),
        )

    b = min(
        np.linspace(-8, 8, 321), key=lambda candidate: evaluate_exponent(candidate)[0]
    )
    step = 0.05
    direction = -np.sign(evaluate_exponent(b)[2])
    while evaluate_exponent(b + direction * step)[2] * direction < 0 and step < 30:
        b, step = b + direction * step, step * 2
    while step > 1e-15:
        step /= 2
        b += (
            direction
            * step
            * (evaluate_exponent(b + direction * step)[2] * direction < 0)
        )
    return evaluate_exponent(b)[1] * math.exp(-b * log_mean), b


def power_law_fit(df: DataFrame, days: str, y: str, by: Names) -> DataFrame:
    """Fit ``y = a * days^b`` per group by least squares on the original scale, returning ``n``, ``a``, ``b`` and ``rmse``.

    Spark aggregates each group to a count, mean and variance per whole day. These aggregates are bounded in size by the
    date range and give the same fit as the raw rows. Groups with fewer than three distinct days are dropped.
    """
    keys = as_list(by)
    valid_df = df.where(present(y) & (col(days) > 0))
    daily_df = group_aggregate(
        valid_df, [*keys, days], n=count("*"), mean=avg(y), variance=var_pop(y)
    )

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        x, n, mean, variance = (
            group.sort_values(days)[[days, "n", "mean", "variance"]].to_numpy(float).T
        )
        a, b = _solve_power_law(x, n, mean) if len(x) >= 3 else (0.0, 0.0)
        rmse = math.sqrt(n @ (variance + (mean - a * x**b) ** 2) / n.sum())
        return (
            group[keys]
            .head(int(len(x) >= 3))
            .assign(n=group["n"].sum(), a=a, b=b, rmse=rmse)
        )

    schema = daily_df.select(
        *keys, "n", *[col("mean").alias(name) for name in ("a", "b", "rmse")]
    ).schema
    return daily_df.groupBy(*keys).applyInPandas(fit_group, schema)


def local_trend(
    df: DataFrame,
    x: str,
    y: str,
    grid: Sequence[float],
    span: Fraction = Fraction(2, 3),
) -> DataFrame:
    """Compute the LOESS ``local_fit`` at each grid ``point``.

    Each fit is a tricube-weighted linear regression on the nearest ``span`` fraction of rows.
    """
    sums_df = group_aggregate(
        df.where(present(x, y)), x, _rows=count("*"), _sum=F.sum(col(y).cast("double"))
    )
    offset = col(x) - col("point")
    distances_df = (
        checkpoint_to_parquet(sums_df)
        .withColumn("point", explode(array_literal(grid, "double")))
        .withColumn("_distance", F.abs(offset))
    )
    ranked_df = value_ranks(distances_df, "_distance", "point", weight="_rows")
    candidate_radii_df = ranked_df.where(
        col("upto") * span.denominator >= col("n") * span.numerator
    )
    neighbours_df = distances_df.join(
        group_aggregate(candidate_radii_df, "point", _reach=F.min("_distance")), "point"
    ).where("_distance < _reach")
    weight = F.pow(1 - F.pow(col("_distance") / col("_reach"), 3), 3)
    s0, s1, s2 = (F.sum(weight * col("_rows") * F.pow(offset, k)) for k in range(3))
    t0, t1 = (F.sum(weight * col("_sum") * F.pow(offset, k)) for k in range(2))
    return group_aggregate(
        neighbours_df,
        "point",
        local_fit=when(
            count("*") > 1, try_divide(s2 * t0 - s1 * t1, s0 * s2 - s1 * s1)
        ),
    )


def huber_line(
    df: DataFrame, x: str, y: str, tuning: float = 1.345
) -> tuple[float, float] | None:
    """Fit a Huber regression line and return its intercept and slope, or None if the fit is undefined.

    The scale is estimated from the exact median absolute residual. The result is the fixed point of iteratively
    reweighted least squares (IRLS). Newton steps reach it in far fewer passes over the table, with IRLS as the fallback
    if they do not converge. Call ``checkpoint_to_parquet`` first if the input is expensive to recompute.
    """
    valid_df = df.where(present(x, y))
    moments = table_moments(valid_df, [x, y])
    if (ols_fit := moments.least_squares()) is None:
        return None
    x_mean = float(moments.mean[0])
    x_std = float(moments.std[0])
    z = (col(x) - x_mean) / x_std
    coefs = np.array([moments.mean[1], ols_fit[1][0] * x_std])
    median_bounds = None
    for iteration in bounded_iterations(_MAX_HUBER_STEPS, "The robust line"):
        residual = col(y) - float(coefs[0]) - float(coefs[1]) * z
        median = select_quantile(valid_df, F.abs(residual), 0.5, median_bounds)
        threshold = tuning * median / _NORMAL_MEDIAN_DEVIATION
        if threshold <= 1e-12 * moments.std[1]:
            break
        is_inlier = F.abs(residual) <= threshold
        clipped_residual = clip(residual, -threshold, threshold)
        weights = [
            is_inlier.cast("double"),
            when(is_inlier, 1.0).otherwise(threshold / F.abs(residual)),
        ]
        matrices = [
            array(F.sum(w), F.sum(w * z), F.sum(w * z), F.sum(w * z * z))
            for w in weights
        ]
        gradient, hessian, irls_gram = valid_df.agg(
            array(F.sum(clipped_residual), F.sum(clipped_residual * z)), *matrices
        ).collect()[0]
        use_newton = (
            0 < iteration < _NEWTON_STEPS
            and np.linalg.cond(np.reshape(hessian, (2, 2))) < 1e4
        )
        step = np.linalg.lstsq(
            np.reshape(hessian if use_newton else irls_gram, (2, 2)), gradient
        )[0]
        coefs += step
        step_norm = float(np.abs(step).sum())
        if step_norm <= 1e-9 * threshold:
            break
        median_bounds = (
            (median - 2 * step_norm, median + 2 * step_norm)
            if step_norm < 0.003 * median
            else None
        )
    return float(coefs[0] - coefs[1] * x_mean / x_std), float(coefs[1] / x_std)


def smooth_trend(df: DataFrame, x: str, y: str, grid: Sequence[float]) -> DataFrame:
    """Compute the LOESS ``local_fit`` and Huber ``robust_fit`` at every grid ``point``; each is null where undefined."""
    huber_fit = huber_line(df, x, y)
    robust_fit = (
        huber_fit[0] + huber_fit[1] * col("point")
        if huber_fit
        else lit(None).cast("double")
    )
    grid_df = create_local_df(
        df.sparkSession, [(float(point),) for point in grid], "point double"
    )
    return join_group_stats(grid_df, local_trend(df, x, y, grid), "point").withColumn(
        "robust_fit", robust_fit
    )
