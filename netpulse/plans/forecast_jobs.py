"""Forecast jobs over a folder of landed tables.

``search`` runs the per-series-metric model search once and writes its typed
output; the stationarity, candidate, model, forecast, score and diagnostic
queries are projections and small joins of that table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.columns import METRIC_KEYS, SERIES
from netpulse.operators import diagnostics, outliers, scaling, scoring
from netpulse.plans import forecasting, stages
from netpulse.session import new_table_path, write_table

ORDER_COLUMNS = ["p", "d", "q", "sp", "sd", "sq", "period"]
COEF_COLUMNS = ["beta", "ar", "ma", "sar", "sma", "sigma2", "loglik", "aic"]


@dataclass
class SearchResult:
    rows: DataFrame  # model input rows (treated, scaled, split, regressors), written
    out: DataFrame  # typed task output, written


_SEARCHES: dict[tuple, SearchResult] = {}


ORIGINS = ("series_end", "train_end")


def search(
    spark: SparkSession,
    base: str,
    days: int = 2,
    origins: tuple[str, ...] = ORIGINS,
    search_stages: tuple[str, ...] = ("adf", "search"),
) -> SearchResult:
    """Run the model search for every series metric and write inputs and output.

    Within one application the written result is reused by later queries over
    the same, unchanged inputs; a full search also serves a test-only request.
    """
    app = spark.sparkContext.applicationId
    marks = stages.input_marks(spark, base)
    key = (app, base, days, tuple(origins), tuple(search_stages), marks)
    full = (app, base, days, tuple(origins), ("adf", "search"), marks)
    for k in (key, full):
        if k in _SEARCHES:
            return _SEARCHES[k]
    result = _run_search(spark, base, days, origins, search_stages)
    _SEARCHES[key] = result
    return result


def _run_search(
    spark: SparkSession,
    base: str,
    days: int,
    origins: tuple[str, ...],
    search_stages: tuple[str, ...],
) -> SearchResult:
    clean = stages.clean(spark, base)
    rows = write_table(forecasting.model_rows(clean), new_table_path(spark, "model_rows"))
    future = None
    if "search" in search_stages:
        grid = stages.grid_from_clean(clean, days)
        metrics = rows.select(*METRIC_KEYS).distinct()
        future = forecasting.future_rows(clean, grid, metrics)
    out = forecasting.run_search(spark, rows, future, stages=search_stages, origins=origins)
    out = write_table(out, new_table_path(spark, "model_search"))
    return SearchResult(rows=rows, out=out)


def stationarity_test(spark: SparkSession, base: str) -> DataFrame:
    res = search(spark, base, search_stages=("adf",))
    return _stationarity(res)


def _stationarity(res: SearchResult) -> DataFrame:
    return res.out.where(F.col("kind") == "adf").select(
        *METRIC_KEYS, "n", "lags", "adf_stat", "p_value", "d", "error"
    )


def candidate_orders_from(stationarity: DataFrame, slots_per_day: int = forecasting.SLOTS_PER_DAY) -> DataFrame:
    """24 candidate orders per series metric with a differencing order, in search order.

    The orders are a literal array expanded on each row, so no join is needed.
    """
    grid = F.array(
        *[
            F.struct(
                F.lit(cid).alias("candidate_id"),
                F.lit(p).alias("p"),
                F.lit(q).alias("q"),
                F.lit(sp).alias("sp"),
                F.lit(sq).alias("sq"),
                F.lit(period).alias("period"),
            )
            for cid, p, q, sp, sq, period in forecasting.candidate_grid(slots_per_day)
        ]
    )
    with_d = stationarity.where(F.col("d").isNotNull()).select(*METRIC_KEYS, "d")
    return with_d.select(*METRIC_KEYS, "d", F.inline(grid)).select(
        *METRIC_KEYS,
        "candidate_id",
        "p",
        "d",
        "q",
        "sp",
        F.col("d").alias("sd"),
        "sq",
        "period",
    )


def candidate_orders(spark: SparkSession, base: str) -> DataFrame:
    return candidate_orders_from(stationarity_test(spark, base))


def _candidates(res: SearchResult) -> DataFrame:
    return res.out.where(F.col("kind") == "candidate")


def score_candidates(spark: SparkSession, base: str) -> DataFrame:
    res = search(spark, base)
    return _candidates(res).select(*METRIC_KEYS, "candidate_id", *COEF_COLUMNS[:5], "sigma2", "loglik", "aic", "error")


def select_best_from(candidates: DataFrame) -> DataFrame:
    """Per series metric the candidate with the least finite AIC; ties go to the earlier one.

    A series metric with no finite AIC gets one row with null candidate_id and
    error 'no_fit'.
    """
    finite = F.col("aic").isNotNull() & ~F.isnan("aic") & (F.abs(F.col("aic")) != float("inf"))
    ranked = candidates.withColumn("_ok", finite)
    best = ranked.groupBy(*METRIC_KEYS).agg(
        F.min_by(
            F.struct("candidate_id", *ORDER_COLUMNS, "aic"),
            F.when(F.col("_ok"), F.struct("aic", "candidate_id")),
        ).alias("_best"),
        F.max(F.col("_ok").cast("int")).alias("_any"),
    )
    return best.select(
        *METRIC_KEYS,
        *[F.when(F.col("_any") == 1, F.col(f"_best.{c}")).alias(c) for c in ["candidate_id", *ORDER_COLUMNS, "aic"]],
        F.when(F.col("_any") == 1, F.lit(None).cast("string")).otherwise(F.lit("no_fit")).alias("error"),
    )


def select_best_model(spark: SparkSession, base: str) -> DataFrame:
    return select_best_from(_candidates(search(spark, base)))


def _models(res: SearchResult) -> DataFrame:
    best = select_best_from(_candidates(res)).where(F.col("error").isNull()).select(*METRIC_KEYS, "candidate_id")
    return _candidates(res).join(best, METRIC_KEYS + ["candidate_id"]).select(
        *METRIC_KEYS, *ORDER_COLUMNS, *COEF_COLUMNS, "error"
    )


def fit_models(spark: SparkSession, base: str) -> DataFrame:
    return _models(search(spark, base))


def _holdout(res: SearchResult) -> DataFrame:
    hold = res.out.where(F.col("kind") == "holdout").select(*METRIC_KEYS, "step", "pos", "predicted_scaled")
    rows = res.rows.where(~F.col("is_train")).select(
        *METRIC_KEYS, "pos", "ts", "treated", "scaled", "data_min", "data_max"
    )
    joined = hold.join(rows, METRIC_KEYS + ["pos"])
    restored = scaling.invert_scaler(joined, column="predicted_scaled", out="predicted")
    return restored.select(
        *METRIC_KEYS,
        "step",
        "ts",
        F.col("treated").alias("actual"),
        "predicted",
        F.col("scaled").alias("actual_scaled"),
        "predicted_scaled",
    )


def forecast_holdout(spark: SparkSession, base: str) -> DataFrame:
    return _holdout(search(spark, base))


def _future(res: SearchResult, spark: SparkSession, base: str, days: int = 2, origin: str = "series_end") -> DataFrame:
    fut = res.out.where((F.col("kind") == "future") & (F.col("origin") == origin)).select(
        *METRIC_KEYS, "request_id", "origin", "step", "predicted_scaled"
    )
    scaler = res.rows.groupBy(*METRIC_KEYS).agg(
        F.first("data_min").alias("data_min"), F.first("data_max").alias("data_max")
    )
    grid = stages.grid_from_clean(res.rows.select(*SERIES, "pos", "ts").distinct(), days)
    joined = fut.join(scaler, METRIC_KEYS, "left").join(grid, SERIES + ["step"], "left")
    restored = scaling.invert_scaler(joined, column="predicted_scaled", out="_raw")
    bounds = outliers.history_bounds(res.rows.select(*METRIC_KEYS, "value"))
    return outliers.bound_by_history(restored, bounds, column="_raw").withColumnRenamed("bounded", "predicted")


def forecast_future(spark: SparkSession, base: str, origin: str = "series_end") -> DataFrame:
    res = search(spark, base)
    return _future(res, spark, base, origin=origin).select(
        *METRIC_KEYS, "origin", "step", "ts", "predicted_scaled", "predicted"
    )


def _scores(holdout: DataFrame) -> DataFrame:
    return scoring.score_forecasts(holdout)


def forecast_metrics(spark: SparkSession, base: str, days: int = 2) -> DataFrame:
    """The whole forecast job; writes the forecast, model and error tables.

    One row per (series metric, phase, step): 'holdout' rows with actuals, 'future'
    rows, and one 'error' row for each series metric that failed anywhere.
    """
    res = search(spark, base, days=days)
    models = _models(res)
    write_table(models, new_table_path(spark, "models"))
    hold = _holdout(res)
    scores = _scores(hold)
    fut = _future(res, spark, base, days)
    orders = models.select(*METRIC_KEYS, *ORDER_COLUMNS)
    phases = hold.select(
        *METRIC_KEYS, F.lit("holdout").alias("phase"), "step", "ts", "actual", "predicted"
    ).unionByName(
        fut.select(
            *METRIC_KEYS,
            F.lit("future").alias("phase"),
            "step",
            "ts",
            F.lit(None).cast("double").alias("actual"),
            "predicted",
        )
    )
    good = (
        phases.join(orders, METRIC_KEYS)
        .join(scores.select(*METRIC_KEYS, "score"), METRIC_KEYS, "left")
        .withColumn("error", F.lit(None).cast("string"))
    )
    errors = _errors(res)
    write_table(errors, new_table_path(spark, "model_errors"))
    err_rows = errors.select(
        *METRIC_KEYS,
        F.lit("error").alias("phase"),
        F.lit(None).cast("int").alias("step"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("double").alias("actual"),
        F.lit(None).cast("double").alias("predicted"),
        *[F.lit(None).cast("int").alias(c) for c in ORDER_COLUMNS],
        F.lit(None).cast("double").alias("score"),
        "error",
    )
    table = good.select(*err_rows.columns).unionByName(err_rows)
    return write_table(table, new_table_path(spark, "forecasts"))


def _errors(res: SearchResult) -> DataFrame:
    """One row per series metric that failed: its first error."""
    errs = res.out.where(F.col("kind") == "error").select(*METRIC_KEYS, "error")
    return errs.groupBy(*METRIC_KEYS).agg(F.first("error").alias("error"))


def residual_whiteness_report(spark: SparkSession, base: str) -> DataFrame:
    """Residual ACF, PACF (with bands) and the Ljung-Box verdict of each fitted model's holdout."""
    hold = _holdout(search(spark, base))
    arrays = diagnostics.acf_arrays(diagnostics.holdout_residuals(hold))
    acf = diagnostics.autocorrelation(arrays).withColumnRenamed("band", "acf_band")
    pacf = diagnostics.partial_autocorrelation(arrays).withColumnRenamed("band", "pacf_band")
    lb = diagnostics.ljung_box(arrays)
    return acf.join(pacf, METRIC_KEYS + ["lag"]).join(lb, METRIC_KEYS)
