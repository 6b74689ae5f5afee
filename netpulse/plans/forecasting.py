"""The forecast job: stationarity test, order search, fit, holdout and future forecasts.

Everything estimation needs for one series metric (its training and holdout
rows with scaled regressors, and its future slots) is shipped to one grouped
pandas task, which runs the whole search there: the ADF test, all 24 candidate
orders and the forecasts of the winner. Training rows are never copied per
candidate, and the fitted coefficients are reused for both forecasts. The task
returns typed rows (``kind``) that the queries below select from; the job writes
them once, so every report reads a table rather than re-fitting.

Groups are hash-partitioned explicitly (``repartition``) so each task holds a
few series metrics: adaptive execution sizes tasks by bytes, and these tasks are
small in bytes but heavy in compute.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.columns import METRIC_KEYS, REGRESSORS, SERIES
from netpulse.operators import features, outliers, scaling, targets
from netpulse.plans import arima
from netpulse.session import ship_package

SLOTS_PER_DAY = 3
# Series metrics that one task fits, on average, and how many it takes if they are only tested, which is quick.
METRICS_PER_TASK = 8
TESTS_PER_TASK = 256
# Search order of the candidates: outer loop over (p, q), inner over (sp, sq, period).
ORDER_PAIRS = [(0, 1), (1, 0), (1, 1), (1, 2), (2, 1), (2, 2)]
SEASONAL_ORDERS = [(1, 0, 1), (1, 1, 1), (1, 0, 7), (1, 1, 7)]  # period in days


def candidate_grid(slots_per_day: int = SLOTS_PER_DAY) -> list[tuple[int, int, int, int, int, int]]:
    """The 24 (candidate_id, p, q, sp, sq, period) rows, in search order."""
    rows = []
    cid = 0
    for p, q in ORDER_PAIRS:
        for sp, sq, days in SEASONAL_ORDERS:
            cid += 1
            rows.append((cid, p, q, sp, sq, days * slots_per_day))
    return rows


OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("site_code", T.StringType()),
        T.StructField("probe_code", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("candidate_id", T.IntegerType()),
        T.StructField("p", T.IntegerType()),
        T.StructField("d", T.IntegerType()),
        T.StructField("q", T.IntegerType()),
        T.StructField("sp", T.IntegerType()),
        T.StructField("sd", T.IntegerType()),
        T.StructField("sq", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("beta", T.ArrayType(T.DoubleType())),
        T.StructField("ar", T.ArrayType(T.DoubleType())),
        T.StructField("ma", T.ArrayType(T.DoubleType())),
        T.StructField("sar", T.ArrayType(T.DoubleType())),
        T.StructField("sma", T.ArrayType(T.DoubleType())),
        T.StructField("sigma2", T.DoubleType()),
        T.StructField("loglik", T.DoubleType()),
        T.StructField("aic", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("lags", T.IntegerType()),
        T.StructField("adf_stat", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("pos", T.LongType()),
        T.StructField("predicted_scaled", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)
_FIELDS = [f.name for f in OUTPUT_SCHEMA.fields]


def _row(keys: dict, kind: str, **values) -> dict:
    row = dict.fromkeys(_FIELDS)
    row.update(keys)
    row["kind"] = kind
    row.update(values)
    return row


def _fit_dict(f: arima.Fit) -> dict:
    ok = f.error is None
    return {
        "beta": [float(v) for v in f.beta] if ok else None,
        "ar": [float(v) for v in f.ar] if ok else None,
        "ma": [float(v) for v in f.ma] if ok else None,
        "sar": [float(v) for v in f.sar] if ok else None,
        "sma": [float(v) for v in f.sma] if ok else None,
        "sigma2": float(f.sigma2) if ok else None,
        "loglik": float(f.loglik) if ok else None,
        "aic": float(f.aic) if ok else None,
        "error": f.error,
    }


def _order_dict(o: arima.Order, cid: int | None) -> dict:
    return {"candidate_id": cid, "p": o.p, "d": o.d, "q": o.q, "sp": o.sp, "sd": o.sd, "sq": o.sq, "period": o.period}


def _finite(x) -> bool:
    return x is not None and np.isfinite(x)


def _future_groups(fut: pd.DataFrame, origins: Sequence[str]):
    """Future slots per (request, origin): one grid per request, or the job's origins."""
    if not len(fut):
        return []
    if fut["request_id"].notna().any():
        groups = []
        for (rid, origin), slots in fut.groupby(["request_id", "origin"], sort=True):
            groups.append(((int(rid), str(origin)), slots))
        return groups
    return [((None, origin), fut) for origin in origins]


def make_series_task(
    stages: Sequence[str], origins: Sequence[str], slots_per_day: int, max_iter: int
):
    """Build the per-series-metric pandas function.

    ``stages`` picks what to compute: 'adf' only, or 'search' (adds candidates,
    the selected model and forecasts).
    """
    grid = candidate_grid(slots_per_day)
    search = "search" in stages

    def task(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        keys = {k: first[k] for k in METRIC_KEYS}
        out: list[dict] = []
        hist = pdf[pdf["phase"] != "future"].sort_values("pos")
        train = hist[hist["is_train"]]
        y_train = train["scaled"].to_numpy(dtype=float)
        n, lags, stat, p_value, d, err = arima.adf_test(y_train)
        out.append(
            _row(keys, "adf", n=int(n), lags=lags, adf_stat=stat, p_value=p_value, d=d, error=err)
        )
        if not search:
            return pd.DataFrame(out, columns=_FIELDS)
        if err is not None:
            out.append(_row(keys, "error", error=err))
            return pd.DataFrame(out, columns=_FIELDS)
        X_train = train[REGRESSORS].to_numpy(dtype=float)
        best = None
        previous = None
        for cid, p, q, sp, sq, period in grid:
            order = arima.Order(p, d, q, sp, d, sq, period)
            fit = arima.fit(y_train, X_train, order, max_iter=max_iter, start=arima.start_from(previous, order))
            previous = fit
            out.append(_row(keys, "candidate", **_order_dict(order, cid), **_fit_dict(fit)))
            if fit.error is None and _finite(fit.aic) and (best is None or fit.aic < best[1].aic):
                best = (cid, fit)
        if best is None:
            out.append(_row(keys, "error", error="no_fit"))
            return pd.DataFrame(out, columns=_FIELDS)
        cid, model = best
        out.append(_row(keys, "model", **_order_dict(model.order, cid), **_fit_dict(model)))
        try:
            out += forecast_points(keys, hist, pdf[pdf["phase"] == "future"], model)
        except (ArithmeticError, ValueError, np.linalg.LinAlgError) as exc:  # other series go on
            out.append(_row(keys, "error", error=f"forecast_failed: {exc}"))
        return pd.DataFrame(out, columns=_FIELDS)

    def forecast_points(keys: dict, hist: pd.DataFrame, fut: pd.DataFrame, model: arima.Fit) -> list[dict]:
        """Rows of the holdout forecast and of every future one."""

        def ahead(rows: pd.DataFrame, slots: pd.DataFrame) -> np.ndarray:
            known, wanted = (df[REGRESSORS].to_numpy(dtype=float) for df in (rows, slots))
            return arima.forecast(rows["scaled"].to_numpy(dtype=float), known, wanted, model)

        points, train, hold = [], hist[hist["is_train"]], hist[~hist["is_train"]]
        if len(hold):
            for j, (pos, v) in enumerate(zip(hold["pos"], ahead(train, hold)), start=1):
                points.append(_row(keys, "holdout", step=j, pos=int(pos), predicted_scaled=float(v)))
        for (request_id, origin), slots in _future_groups(fut, origins):
            slots = slots.sort_values("step")
            for step, v in zip(slots["step"], ahead(hist if origin == "series_end" else train, slots)):
                points.append(_row(keys, "future", request_id=request_id, origin=origin, step=int(step), predicted_scaled=float(v)))
        return points

    return task


# --- inputs ---------------------------------------------------------------------------


def model_rows(clean: DataFrame) -> DataFrame:
    """Treated, scaled and split target rows with their scaled history regressors.

    Regressors are computed and scaled on the wide series rows before the
    unpivot, so they ride along without a join.
    """
    occupancy = F.coalesce(F.rint("occupancy"), F.lit(0.0))
    wide = clean.select(
        *clean.columns,
        F.col("dow").cast("double").alias("r_dow"),
        F.col("hour").cast("double").alias("r_hour"),
        occupancy.alias("r_occupancy"),
        features.peak_flag(F.col("hour")).cast("double").alias("r_is_peak"),
        occupancy.alias("r_occupancy_total"),
    )
    rcols = [f"r_{c}" for c in REGRESSORS]
    wide = scaling.scale_regressors(wide, rcols)
    long = targets.select_targets(wide, carry=rcols)
    split = targets.split_holdout(scaling.scale_target(outliers.treat_outliers(long)))
    return split.drop("hour").withColumnsRenamed({f"r_{c}": c for c in REGRESSORS})


def future_rows(clean: DataFrame, grid: DataFrame, metrics: DataFrame) -> DataFrame:
    """Future slots of every series metric with regressors scaled by history's parameters."""
    fut = features.future_regressors(grid, clean)
    scaler = scaling.regressor_scaler(features.history_regressors(clean))
    scaled = scaling.apply_scaler(fut, scaler)
    return scaled.join(metrics, SERIES)


def run_search(
    spark: SparkSession,
    rows: DataFrame,
    future: DataFrame | None = None,
    stages: Sequence[str] = ("adf", "search"),
    origins: Sequence[str] = ("series_end",),
    slots_per_day: int = SLOTS_PER_DAY,
    max_iter: int = 500,
) -> DataFrame:
    """Run the per-series-metric task over ``rows`` (from ``model_rows``) and future slots."""
    ship_package()
    searched = "search" in stages
    cols = METRIC_KEYS + ["phase", "pos", "step", "is_train", "scaled", "request_id", "origin"] + (REGRESSORS if searched else [])
    hist = rows.select(
        *METRIC_KEYS,
        F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("holdout")).alias("phase"),
        "pos",
        F.lit(None).cast("int").alias("step"),
        "is_train",
        "scaled",
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("string").alias("origin"),
        *REGRESSORS,
    )
    data = hist
    if future is not None:
        data = hist.unionByName(
            future.select(
                *METRIC_KEYS,
                F.lit("future").alias("phase"),
                F.lit(None).cast("bigint").alias("pos"),
                F.col("step").cast("int"),
                F.lit(False).alias("is_train"),
                F.lit(None).cast("double").alias("scaled"),
                (F.col("request_id") if "request_id" in future.columns else F.lit(None)).cast("bigint").alias("request_id"),
                (F.col("origin") if "origin" in future.columns else F.lit(None)).cast("string").alias("origin"),
                *REGRESSORS,
            )
        )
    n = rows.select(*METRIC_KEYS).distinct().count() // (METRICS_PER_TASK if searched else TESTS_PER_TASK) + 1
    task = make_series_task(stages, origins, slots_per_day, max_iter)
    return data.select(*cols).repartition(n, *METRIC_KEYS).groupBy(*METRIC_KEYS).applyInPandas(
        task, OUTPUT_SCHEMA
    )
