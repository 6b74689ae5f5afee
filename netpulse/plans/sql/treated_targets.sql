-- Target rows of the clean series, their outlier treatment, scaling and split, the
-- seasonal-naive holdout pairs and the score of each series metric.
target_rows AS (
    SELECT site_code, probe_code, direction, metric, pos, ts, hour, value FROM (
        SELECT site_code, probe_code, direction, 'latency' AS metric, pos, ts, hour, latency AS value FROM clean_series
        UNION ALL
        SELECT site_code, probe_code, direction, 'packet_loss', pos, ts, hour, packet_loss FROM clean_series
        UNION ALL
        SELECT site_code, probe_code, direction, 'jitter', pos, ts, hour, jitter FROM clean_series
        UNION ALL
        SELECT site_code, probe_code, direction, direction, pos, ts, hour,
               CASE WHEN direction = 'upload' THEN upload ELSE download END FROM clean_series
    ) WHERE value IS NOT NULL
),
fenced AS (
    SELECT *,
      quantile_cont(value, [0.25, 0.75]) OVER g AS q,
      quantile_cont(CASE WHEN value > -1 THEN ln(1 + value) END, [0.25, 0.75]) OVER g AS lq,
      median(value) OVER (PARTITION BY site_code, probe_code, direction, metric, hour) AS hour_median,
      CASE WHEN value > -1 THEN ln(1 + value) END AS lv
    FROM target_rows
    WINDOW g AS (PARTITION BY site_code, probe_code, direction, metric)
),
treated AS (
    SELECT site_code, probe_code, direction, metric, pos, ts, value,
      CASE WHEN contains(lower(metric), 'upload') THEN 'log_median'
           WHEN contains(lower(metric), 'packet_loss') THEN 'none' ELSE 'clip' END AS rule,
      round(q[1] - 1.5 * (q[2] - q[1]), 9) AS clip_lo, round(q[2] + 1.5 * (q[2] - q[1]), 9) AS clip_hi,
      round(lq[1] - 1.5 * (lq[2] - lq[1]), 9) AS log_lo, round(lq[2] + 1.5 * (lq[2] - lq[1]), 9) AS log_hi,
      lv, hour_median
    FROM fenced
),
treated_rows AS (
    SELECT site_code, probe_code, direction, metric, pos, ts, value, rule,
      CASE WHEN rule = 'log_median' THEN
             CASE WHEN lv IS NOT NULL AND (lv < log_lo OR lv > log_hi) THEN hour_median ELSE value END
           WHEN rule = 'clip' THEN
             CASE WHEN value < clip_lo THEN clip_lo WHEN value > clip_hi THEN clip_hi ELSE value END
           ELSE value END AS treated,
      CASE WHEN rule = 'log_median' THEN log_lo WHEN rule = 'clip' THEN clip_lo END AS lower_fence,
      CASE WHEN rule = 'log_median' THEN log_hi WHEN rule = 'clip' THEN clip_hi END AS upper_fence
    FROM treated
),
split_rows AS (
    SELECT *, CAST(floor(count(*) OVER g * 0.8) AS BIGINT) AS n_train
    FROM treated_rows
    WINDOW g AS (PARTITION BY site_code, probe_code, direction, metric)
),
naive_pairs AS (
    SELECT h.site_code, h.probe_code, h.direction, h.metric,
           CAST(h.pos - h.n_train AS INTEGER) AS step, h.treated AS actual, t.treated AS predicted
    FROM split_rows h
    JOIN split_rows t
      ON t.site_code = h.site_code AND t.probe_code = h.probe_code AND t.direction = h.direction
     AND t.metric = h.metric
     AND t.pos = greatest(1, h.n_train - 3 + ((h.pos - h.n_train - 1) % 3) + 1)
    WHERE h.pos > h.n_train AND h.n_train >= 1
),
pair_fences AS (
    SELECT *, abs(actual - predicted) AS e,
      quantile_cont(actual, [0.25, 0.75]) OVER g AS q,
      quantile_cont(abs(actual), 0.05) OVER g AS p5
    FROM naive_pairs
    WINDOW g AS (PARTITION BY site_code, probe_code, direction, metric)
),
pair_flags AS (
    SELECT *,
      actual >= round(q[1] - 1.5 * (q[2] - q[1]), 9) AND actual <= round(q[2] + 1.5 * (q[2] - q[1]), 9) AS in_fence,
      abs(actual) > p5 AS above_p5
    FROM pair_fences
),
pair_scores AS (
    SELECT site_code, probe_code, direction, metric, count(*) AS n,
      least(100.0, 100.0 * avg(2 * e / (abs(actual) + abs(predicted) + 1e-8))) AS smape,
      count(*) FILTER (WHERE in_fence) AS fence_kept,
      sum(abs(actual)) FILTER (WHERE in_fence) AS fence_abs,
      sum(e) FILTER (WHERE in_fence) AS fence_e,
      avg(e) AS mean_e, avg(actual) AS mean_a,
      count(*) FILTER (WHERE actual = 0) AS zeros,
      count(*) FILTER (WHERE above_p5) AS trimmed_kept,
      avg(e / abs(actual)) FILTER (WHERE above_p5) AS mape,
      median(e) AS med_e, median(actual) AS med_a
    FROM pair_flags GROUP BY ALL
),
scores AS (
    SELECT site_code, probe_code, direction, metric, n, smape,
      fence_kept, coalesce(fence_kept >= n * 0.5 AND fence_abs > 0, false) AS fenced_applies,
      CASE WHEN fence_kept >= n * 0.5 AND fence_abs > 0 THEN least(100.0, 100.0 * fence_e / fence_abs) END AS fenced_wmape,
      CASE WHEN mean_a > 0 THEN least(100.0, 100.0 * mean_e / mean_a) ELSE 100.0 END AS relative_mae,
      CAST(zeros AS DOUBLE) / n AS zero_share,
      CAST(zeros AS DOUBLE) / n > 0.8 AS sparse_applies,
      CASE WHEN CAST(zeros AS DOUBLE) / n > 0.8 THEN
        CASE WHEN round(mean_e, 9) < 0.1 THEN 5.0 WHEN round(mean_e, 9) < 0.5 THEN 15.0 WHEN round(mean_e, 9) < 1 THEN 25.0 ELSE 50.0 END END AS sparse,
      trimmed_kept,
      CASE WHEN trimmed_kept > 0 THEN least(100.0, 100.0 * mape) ELSE 100.0 END AS trimmed_mape,
      CASE WHEN med_a > 0 THEN least(100.0, 100.0 * med_e / med_a) ELSE 100.0 END AS relative_median_error
    FROM pair_scores
),
scored AS (
    SELECT *,
      CASE WHEN contains(lower(metric), 'upload') OR contains(lower(metric), 'download') THEN 'smape'
           WHEN contains(lower(metric), 'latency') OR contains(lower(metric), 'jitter') THEN
             CASE WHEN fenced_applies THEN 'fenced_wmape' ELSE 'relative_mae' END
           WHEN sparse_applies THEN 'sparse' ELSE 'trimmed_mape' END AS method
    FROM scores
)
