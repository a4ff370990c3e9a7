"""Trend forecasts of many quarterly series, one task per series.

Model (Taylor and Letham, 2018, trend only, no seasonality): a piecewise-linear
trend in scaled time with up to 25 changepoints placed on the first 80% of the
history. Slope changes get a Laplace prior, so the MAP fit is L1-penalised
least squares, solved here by coordinate descent started from the ordinary
least-squares line (an exactly linear series therefore stays exact). The 80%
interval comes from seeded simulation of future slope changes plus residual
noise. Each series is small (one point per quarter), so ``applyInPandas`` over
the series key runs the fits in parallel, one group per series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTPUT_SCHEMA = ("property_type string, ds date, yhat double, yhat_lower double, yhat_upper double, "
                 "actual double, is_forecast boolean")


def _quarter_starts_after(last: pd.Timestamp, periods: int) -> list[pd.Timestamp]:
    return [last + pd.DateOffset(months=3 * (i + 1)) for i in range(periods)]


def _fit(t: np.ndarray, y: np.ndarray, s: np.ndarray, lam: float, iters: int = 500):
    """Minimise 0.5 |y - m - k t - A d|^2 + lam |d|_1 with A_j = (t - s_j)_+."""
    A = np.maximum(t[:, None] - s[None, :], 0.0) if len(s) else np.zeros((len(t), 0))
    base = np.column_stack([np.ones_like(t), t])
    coef, *_ = np.linalg.lstsq(base, y, rcond=None)
    m, k = coef
    d = np.zeros(A.shape[1])
    r = y - m - k * t
    col_sq = (A * A).sum(axis=0)
    gram = np.linalg.pinv(base.T @ base) @ base.T
    for _ in range(iters):
        moved = 0.0
        for j in range(A.shape[1]):
            if col_sq[j] <= 0:
                continue
            rho = A[:, j] @ r + col_sq[j] * d[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / col_sq[j]
            if new != d[j]:
                r -= A[:, j] * (new - d[j])
                moved = max(moved, abs(new - d[j]))
                d[j] = new
        delta = gram @ r
        m, k = m + delta[0], k + delta[1]
        r = r - base @ delta
        if moved < 1e-12 and np.abs(delta).max() < 1e-12:
            break
    return m, k, d


def forecast_one(pdf: pd.DataFrame, periods: int = 4, n_changepoints: int = 25, changepoint_range: float = 0.8,
                 prior_scale: float = 0.05, interval: float = 0.8, seed: int = 42, n_sims: int = 1000,
                 key: str = "property_type") -> pd.DataFrame:
    """Forecast one series (columns ds, y); history rows plus ``periods`` future quarter starts."""
    pdf = pdf.sort_values("ds")
    if len(pdf) < 4:
        return pd.DataFrame(columns=[key, "ds", "yhat", "yhat_lower", "yhat_upper", "actual", "is_forecast"])
    ds = pd.to_datetime(pdf["ds"]).reset_index(drop=True)
    y = pdf["y"].to_numpy(dtype=float)
    start, span = ds.iloc[0], max((ds.iloc[-1] - ds.iloc[0]).days, 1)
    t = ((ds - start).dt.days / span).to_numpy(dtype=float)
    scale = float(np.abs(y).max()) or 1.0
    yy = y / scale
    hist = int(np.floor(len(y) * changepoint_range))
    ncp = min(n_changepoints, max(hist - 1, 0))
    s = t[np.linspace(0, hist - 1, ncp + 1).round().astype(int)[1:]] if ncp > 0 else np.zeros(0)
    base = np.column_stack([np.ones_like(t), t])
    ols, *_ = np.linalg.lstsq(base, yy, rcond=None)
    sigma0 = float(np.std(yy - base @ ols))
    m, k, d = _fit(t, yy, s, lam=sigma0 ** 2 / prior_scale)

    def trend(tt, deltas):
        A = np.maximum(tt[:, None] - s[None, :], 0.0) if len(s) else np.zeros((len(tt), 0))
        return m + k * tt + A @ deltas

    fit_hist = trend(t, d)
    sigma = float(np.std(yy - fit_hist))
    future = _quarter_starts_after(ds.iloc[-1], periods)
    tf = np.array([(f - start).days / span for f in future], dtype=float)
    yhat_f = trend(tf, d)
    rng = np.random.default_rng(seed)
    mean_abs = float(np.mean(np.abs(d))) if len(d) else 0.0
    rate = len(s) / max(t[-1], 1e-9)
    sims = np.empty((n_sims, len(tf)))
    for i in range(n_sims):
        extra = np.zeros(len(tf))
        if mean_abs > 0 and rate > 0:
            n_new = rng.poisson(rate * (tf[-1] - t[-1]))
            locs = rng.uniform(t[-1], tf[-1], n_new)
            deltas = rng.laplace(0.0, mean_abs, n_new)
            for loc, dl in zip(locs, deltas):
                extra += dl * np.maximum(tf - loc, 0.0)
        sims[i] = yhat_f + extra + rng.normal(0.0, sigma, len(tf)) if sigma > 0 else yhat_f + extra
    lo_q, hi_q = (1 - interval) / 2, 1 - (1 - interval) / 2
    f_lo, f_hi = np.quantile(sims, lo_q, axis=0), np.quantile(sims, hi_q, axis=0)
    noise = rng.normal(0.0, sigma, (n_sims, len(t))) if sigma > 0 else np.zeros((1, len(t)))
    h_lo = fit_hist + np.quantile(noise, lo_q, axis=0)
    h_hi = fit_hist + np.quantile(noise, hi_q, axis=0)
    yhat = np.concatenate([fit_hist, yhat_f]) * scale
    lower = np.minimum(np.concatenate([h_lo, f_lo]) * scale, yhat)
    upper = np.maximum(np.concatenate([h_hi, f_hi]) * scale, yhat)
    return pd.DataFrame({
        key: pdf[key].iloc[0],
        "ds": [x.date() for x in list(ds) + future],
        "yhat": yhat, "yhat_lower": lower, "yhat_upper": upper,
        "actual": list(y) + [None] * periods,
        "is_forecast": [False] * len(y) + [True] * periods,
    })


def forecast_all(series: DataFrame, periods: int = 4, seed: int = 42) -> DataFrame:
    """Forecast every property type's series; series under 4 points give no rows."""
    return series.groupBy("property_type").applyInPandas(
        lambda p: forecast_one(p, periods=periods, seed=seed), OUTPUT_SCHEMA)


def backtest(series: DataFrame, periods: int = 4, seed: int = 42) -> DataFrame:
    """How far forecasts made at past points of each series missed, by type and calendar quarters ahead.

    Every point with three earlier ones is an origin; its forecast sees no later point. Quarters without a value aren't checked.
    naive_mae is the error of expecting the origin's value; coverage the percentage of values within the interval.
    """
    known = series.select("property_type", "ds", "y")
    ends = known.select("property_type", F.col("ds").alias("origin"), F.col("y").alias("last"))
    seen = known.join(ends, "property_type").filter("ds <= origin")  # series are as long as the calendar, not the data

    def replay(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        made = forecast_one(part[["property_type", "ds", "y"]], periods=periods, seed=seed)
        made = made[made["is_forecast"].astype(bool)]
        return made[["property_type", "ds", "yhat", "yhat_lower", "yhat_upper"]].assign(
            origin=key[1], last=part["last"].iloc[0], quarters_ahead=range(1, len(made) + 1))

    made = seen.groupBy("property_type", "origin").applyInPandas(
        replay, "property_type string, ds date, yhat double, yhat_lower double, yhat_upper double, origin date, last double, quarters_ahead int")
    return made.join(known, ["property_type", "ds"]).groupBy("property_type", "quarters_ahead").agg(
        F.count(F.lit(1)).alias("n_checks"), F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae"),
        F.avg(F.abs(F.col("last") - F.col("y"))).alias("naive_mae"),
        (F.avg(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("double")) * 100).alias("coverage"))
