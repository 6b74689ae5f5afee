"""DuckDB SQL that states what several queries return, over the raw tables as views.

The views are named as the tables (qos_readings, qos_files, workbook_cells,
qos_sites, forecast_requests). The common table expressions live in ``sql/``;
each constant below is one query's SQL, used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def _ctes(*names: str) -> str:
    parts = [(_SQL / f"{n}.sql").read_text().strip() for n in names]
    body = ",\n".join(
        "\n".join(line for line in p.splitlines() if not line.startswith("--")) for p in parts
    )
    return "WITH " + body + "\n"


_LINES = ("current_lines",)
_PARSED = ("current_lines", "parsed_lines")
_CLEAN = ("current_lines", "parsed_lines", "clean_series")
_TREATED = ("current_lines", "parsed_lines", "clean_series", "treated_targets")

READ_DELIMITED = _ctes(*_LINES) + """
SELECT file_id, source_row, direction, tanggal, jam, speed, latency, packet_loss, jitter, sit_person
FROM read_delimited"""

READ_WORKBOOKS = _ctes(*_LINES) + """
SELECT file_id, source_row, direction, tanggal, jam, speed, latency, packet_loss, jitter, sit_person
FROM read_workbooks"""

READ_MEASUREMENTS = _ctes(*_LINES) + """
SELECT file_id, source_row, site_code, probe_code, file_kind, direction,
       tanggal, jam, speed, latency, packet_loss, jitter, sit_person
FROM read_all"""

INGEST_MEASUREMENT_FILES = _ctes(*_LINES) + "SELECT * FROM current_lines"

PARSE_EVENT_TIME = _ctes(*_PARSED) + "SELECT file_id, source_row, tanggal, jam, ts FROM line_status"

QUARANTINE_BAD_LINES = _ctes(*_PARSED) + """
SELECT file_id, source_row, site_code, reason,
       concat_ws(';', coalesce(tanggal, ''), coalesce(jam, ''), coalesce(speed, ''), coalesce(latency, ''),
                 coalesce(packet_loss, ''), coalesce(jitter, ''), coalesce(sit_person, '')) AS raw_text
FROM line_status WHERE reason IS NOT NULL"""

SERIES_CATALOG = _ctes(*_PARSED) + """
SELECT site_code, probe_code, direction,
       count(DISTINCT file_id) AS files, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS usable,
       min(ts) FILTER (WHERE reason IS NULL) AS first_ts,
       max(ts) FILTER (WHERE reason IS NULL) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) FILTER (WHERE reason IS NULL) AS days,
       count(DISTINCT ts) FILTER (WHERE reason IS NULL) AS slots
FROM line_status GROUP BY ALL"""

CLEAN_MEASUREMENTS = _ctes(*_CLEAN) + "SELECT * FROM clean_series"

DATASET_PROFILE = _ctes(*_CLEAN) + """
SELECT site_code, probe_code, direction, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
       count(upload) > 0 AS has_upload, count(download) > 0 AS has_download,
       count(latency) > 0 AS has_latency, count(packet_loss) > 0 AS has_packet_loss,
       count(jitter) > 0 AS has_jitter, count(occupancy) > 0 AS has_occupancy
FROM clean_series GROUP BY ALL"""

LAST_OBSERVATION = _ctes(*_CLEAN) + """
SELECT site_code, probe_code, direction, count(*) AS rows, max(pos) AS last_pos, arg_max(ts, pos) AS last_ts
FROM clean_series GROUP BY ALL"""

SELECT_TARGETS = _ctes(*_TREATED) + """
SELECT site_code, probe_code, direction, metric, pos, ts, value FROM target_rows"""

TREAT_OUTLIERS = _ctes(*_TREATED) + """
SELECT site_code, probe_code, direction, metric, pos, ts, value, treated, rule FROM treated_rows"""

OUTLIER_REPORT = _ctes(*_TREATED) + """
SELECT site_code, probe_code, direction, metric, any_value(rule) AS rule,
       any_value(lower_fence) AS lower_fence, any_value(upper_fence) AS upper_fence,
       count(*) AS rows, count(*) FILTER (WHERE treated <> value) AS treated_count
FROM treated_rows GROUP BY ALL"""

SCORE_FORECASTS = _ctes(*_TREATED) + """
SELECT site_code, probe_code, direction, metric, method,
       CASE method WHEN 'smape' THEN smape WHEN 'fenced_wmape' THEN fenced_wmape
                   WHEN 'relative_mae' THEN relative_mae WHEN 'sparse' THEN sparse
                   ELSE trimmed_mape END AS score
FROM scored"""

SMAPE = _ctes(*_TREATED) + "SELECT site_code, probe_code, direction, metric, n, smape AS score FROM scored"

BY_QUERY = {
    "read_delimited": READ_DELIMITED,
    "read_workbooks": READ_WORKBOOKS,
    "read_measurements": READ_MEASUREMENTS,
    "ingest_measurement_files": INGEST_MEASUREMENT_FILES,
    "parse_event_time": PARSE_EVENT_TIME,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES,
    "series_catalog": SERIES_CATALOG,
    "clean_measurements": CLEAN_MEASUREMENTS,
    "dataset_profile": DATASET_PROFILE,
    "last_observation": LAST_OBSERVATION,
    "select_targets": SELECT_TARGETS,
    "treat_outliers": TREAT_OUTLIERS,
    "outlier_report": OUTLIER_REPORT,
    "score_forecasts": SCORE_FORECASTS,
    "smape": SMAPE,
}
