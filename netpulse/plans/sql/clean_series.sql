-- Clean series rows: lines with a time and a metric, numbered by (ts, file_id, source_row)
-- per series, interior gaps interpolated by position, edges filled, hour and ISO weekday.
kept AS (
    SELECT site_code, probe_code, direction, ts, file_id, source_row,
           CASE WHEN direction = 'upload' THEN v_speed END AS upload,
           CASE WHEN direction = 'download' THEN v_speed END AS download,
           v_latency AS latency, v_packet_loss AS packet_loss, v_jitter AS jitter, v_occupancy AS occupancy
    FROM line_status
    WHERE blank_reason IS NULL AND ts IS NOT NULL
      AND ((direction = 'upload' AND v_speed IS NOT NULL) OR (direction = 'download' AND v_speed IS NOT NULL)
           OR v_latency IS NOT NULL OR v_packet_loss IS NOT NULL OR v_jitter IS NOT NULL)
),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY site_code, probe_code, direction
                                 ORDER BY ts, file_id, source_row) AS pos
    FROM kept
),
neighbours AS (
    SELECT *,
      last_value(CASE WHEN upload IS NOT NULL THEN {'v': upload, 'p': pos} END IGNORE NULLS) OVER w_before AS pu,
      first_value(CASE WHEN upload IS NOT NULL THEN {'v': upload, 'p': pos} END IGNORE NULLS) OVER w_after AS nu,
      last_value(CASE WHEN download IS NOT NULL THEN {'v': download, 'p': pos} END IGNORE NULLS) OVER w_before AS pd,
      first_value(CASE WHEN download IS NOT NULL THEN {'v': download, 'p': pos} END IGNORE NULLS) OVER w_after AS nd,
      last_value(CASE WHEN latency IS NOT NULL THEN {'v': latency, 'p': pos} END IGNORE NULLS) OVER w_before AS pl,
      first_value(CASE WHEN latency IS NOT NULL THEN {'v': latency, 'p': pos} END IGNORE NULLS) OVER w_after AS nl,
      last_value(CASE WHEN packet_loss IS NOT NULL THEN {'v': packet_loss, 'p': pos} END IGNORE NULLS) OVER w_before AS pp,
      first_value(CASE WHEN packet_loss IS NOT NULL THEN {'v': packet_loss, 'p': pos} END IGNORE NULLS) OVER w_after AS np_,
      last_value(CASE WHEN jitter IS NOT NULL THEN {'v': jitter, 'p': pos} END IGNORE NULLS) OVER w_before AS pj,
      first_value(CASE WHEN jitter IS NOT NULL THEN {'v': jitter, 'p': pos} END IGNORE NULLS) OVER w_after AS nj,
      last_value(CASE WHEN occupancy IS NOT NULL THEN {'v': occupancy, 'p': pos} END IGNORE NULLS) OVER w_before AS po,
      first_value(CASE WHEN occupancy IS NOT NULL THEN {'v': occupancy, 'p': pos} END IGNORE NULLS) OVER w_after AS no_
    FROM positioned
    WINDOW w_before AS (PARTITION BY site_code, probe_code, direction ORDER BY pos
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           w_after AS (PARTITION BY site_code, probe_code, direction ORDER BY pos
                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
clean_series AS (
    SELECT site_code, probe_code, direction, pos, ts,
      coalesce(upload, CASE WHEN pu IS NOT NULL AND nu IS NOT NULL
               THEN pu.v + (nu.v - pu.v) * (pos - pu.p) / (nu.p - pu.p) END, pu.v, nu.v) AS upload,
      coalesce(download, CASE WHEN pd IS NOT NULL AND nd IS NOT NULL
               THEN pd.v + (nd.v - pd.v) * (pos - pd.p) / (nd.p - pd.p) END, pd.v, nd.v) AS download,
      coalesce(latency, CASE WHEN pl IS NOT NULL AND nl IS NOT NULL
               THEN pl.v + (nl.v - pl.v) * (pos - pl.p) / (nl.p - pl.p) END, pl.v, nl.v) AS latency,
      coalesce(packet_loss, CASE WHEN pp IS NOT NULL AND np_ IS NOT NULL
               THEN pp.v + (np_.v - pp.v) * (pos - pp.p) / (np_.p - pp.p) END, pp.v, np_.v) AS packet_loss,
      coalesce(jitter, CASE WHEN pj IS NOT NULL AND nj IS NOT NULL
               THEN pj.v + (nj.v - pj.v) * (pos - pj.p) / (nj.p - pj.p) END, pj.v, nj.v) AS jitter,
      coalesce(occupancy, CASE WHEN po IS NOT NULL AND no_ IS NOT NULL
               THEN po.v + (no_.v - po.v) * (pos - po.p) / (no_.p - po.p) END, po.v, no_.v) AS occupancy,
      CAST(hour(ts) AS INTEGER) AS hour,
      CAST(isodow(ts) AS INTEGER) AS dow
    FROM neighbours
)
