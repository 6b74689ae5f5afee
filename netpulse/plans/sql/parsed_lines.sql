-- Each current line with its parsed time, its numbers and the first check it fails.
trimmed AS (
    SELECT *,
           trim(tanggal, E' \t\r\n\f\v') AS d_t,
           trim(jam, E' \t\r\n\f\v') AS j_t
    FROM current_lines
),
time_parts AS (
    SELECT *,
           CASE WHEN regexp_full_match(j_t, '[0-9]{1,2}[.:][0-9]{1,2}')
                THEN string_split(replace(j_t, ':', '.'), '.') END AS hm,
           string_split(d_t, '/') AS slash,
           string_split(d_t, '-') AS dash,
           regexp_full_match(coalesce(d_t, '') || ' ' || coalesce(j_t, ''),
                             '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
             AND d_t IS NOT NULL AND j_t IS NOT NULL AS iso_ok,
           string_split(regexp_replace(d_t || ' ' || j_t, '[- :]', '|', 'g'), '|') AS iso
    FROM trimmed
),
time_fields AS (
    SELECT *,
           CAST(hm[1] AS INTEGER) AS hh, CAST(hm[2] AS INTEGER) AS mi,
           CASE WHEN regexp_full_match(d_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN [CAST(slash[3] AS INTEGER), CAST(slash[2] AS INTEGER), CAST(slash[1] AS INTEGER)] END AS l1,
           CASE WHEN regexp_full_match(d_t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN [CAST(dash[1] AS INTEGER), CAST(dash[2] AS INTEGER), CAST(dash[3] AS INTEGER)] END AS l2,
           CASE WHEN regexp_full_match(d_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN [CAST(dash[3] AS INTEGER), CAST(dash[2] AS INTEGER), CAST(dash[1] AS INTEGER)] END AS l3,
           CASE WHEN iso_ok THEN [CAST(iso[1] AS INTEGER), CAST(iso[2] AS INTEGER), CAST(iso[3] AS INTEGER),
                                  CAST(iso[4] AS INTEGER), CAST(iso[5] AS INTEGER),
                                  CASE WHEN len(iso) = 6 THEN CAST(iso[6] AS INTEGER) ELSE 0 END] END AS l4
    FROM time_parts
),
timed AS (
    SELECT *,
           coalesce(
             CASE WHEN l1 IS NOT NULL AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND l1[2] BETWEEN 1 AND 12
                       AND l1[3] BETWEEN 1 AND day(last_day(make_date(l1[1], l1[2], 1)))
                  THEN make_timestamp(l1[1], l1[2], l1[3], hh, mi, 0) END,
             CASE WHEN l2 IS NOT NULL AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND l2[2] BETWEEN 1 AND 12
                       AND l2[3] BETWEEN 1 AND day(last_day(make_date(l2[1], l2[2], 1)))
                  THEN make_timestamp(l2[1], l2[2], l2[3], hh, mi, 0) END,
             CASE WHEN l3 IS NOT NULL AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND l3[2] BETWEEN 1 AND 12
                       AND l3[3] BETWEEN 1 AND day(last_day(make_date(l3[1], l3[2], 1)))
                  THEN make_timestamp(l3[1], l3[2], l3[3], hh, mi, 0) END,
             CASE WHEN l4 IS NOT NULL AND l4[4] BETWEEN 0 AND 23 AND l4[5] BETWEEN 0 AND 59 AND l4[6] BETWEEN 0 AND 59
                       AND l4[2] BETWEEN 1 AND 12 AND l4[3] BETWEEN 1 AND day(last_day(make_date(l4[1], l4[2], 1)))
                  THEN make_timestamp(l4[1], l4[2], l4[3], l4[4], l4[5], l4[6]) END
           ) AS ts
    FROM time_fields
),
numbered AS (
    SELECT *,
           replace(trim(speed, E' \t\r\n\f\v'), ',', '.') AS n_speed,
           replace(trim(latency, E' \t\r\n\f\v'), ',', '.') AS n_latency,
           replace(trim(packet_loss, E' \t\r\n\f\v'), ',', '.') AS n_packet_loss,
           replace(trim(jitter, E' \t\r\n\f\v'), ',', '.') AS n_jitter,
           replace(trim(sit_person, E' \t\r\n\f\v'), ',', '.') AS n_sit_person
    FROM timed
),
parsed_lines AS (
    SELECT file_id, source_row, site_code, probe_code, file_kind, direction, tanggal, jam,
           speed, latency, packet_loss, jitter, sit_person, uploaded_at, ts,
           CASE WHEN regexp_full_match(n_speed, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(n_speed AS DOUBLE)) THEN try_cast(n_speed AS DOUBLE) END AS v_speed,
           CASE WHEN regexp_full_match(n_latency, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(n_latency AS DOUBLE)) THEN try_cast(n_latency AS DOUBLE) END AS v_latency,
           CASE WHEN regexp_full_match(n_packet_loss, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(n_packet_loss AS DOUBLE)) THEN try_cast(n_packet_loss AS DOUBLE) END AS v_packet_loss,
           CASE WHEN regexp_full_match(n_jitter, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(n_jitter AS DOUBLE)) THEN try_cast(n_jitter AS DOUBLE) END AS v_jitter,
           CASE WHEN regexp_full_match(n_sit_person, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(n_sit_person AS DOUBLE)) THEN try_cast(n_sit_person AS DOUBLE) END AS v_occupancy,
           CASE WHEN coalesce(tanggal, '') = '' AND coalesce(jam, '') = '' AND coalesce(speed, '') = ''
                     AND coalesce(latency, '') = '' AND coalesce(packet_loss, '') = ''
                     AND coalesce(jitter, '') = '' AND coalesce(sit_person, '') = '' THEN 'blank' END AS blank_reason
    FROM numbered
),
line_status AS (
    SELECT *,
           CASE WHEN blank_reason IS NOT NULL THEN 'blank'
                WHEN ts IS NULL THEN 'bad_time'
                WHEN v_speed IS NULL AND v_latency IS NULL AND v_packet_loss IS NULL AND v_jitter IS NULL THEN 'no_metric'
           END AS reason
    FROM parsed_lines
)
