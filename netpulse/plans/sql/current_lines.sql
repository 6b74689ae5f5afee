-- Current lines of uploaded files: text lines split by their own header, spreadsheet
-- rows rendered as text, superseded files dropped, one copy per (file_id, source_row).
file_catalog AS (
    SELECT f.*,
           CASE WHEN lower(file_name) LIKE '%.csv' THEN 'csv' ELSE 'workbook' END AS file_kind,
           file_id IN (SELECT replaces_file_id FROM qos_files WHERE replaces_file_id IS NOT NULL) AS superseded
    FROM qos_files f
),
text_headers AS (
    SELECT file_id,
           list_transform(string_split(header_line, ';'), lambda x: lower(trim(x))) AS names
    FROM qos_files
),
text_dir AS (
    SELECT file_id, names,
           CASE WHEN list_contains(names, 'upload') THEN 'upload'
                WHEN list_contains(names, 'download') THEN 'download' END AS direction
    FROM text_headers
),
text_lines AS (
    SELECT r.file_id, r.source_row, h.direction,
           string_split(r.raw_line, ';') AS fields, h.names
    FROM qos_readings r LEFT JOIN text_dir h USING (file_id)
),
read_delimited AS (
    SELECT file_id, source_row, direction,
           nullif(CASE WHEN list_position(names, 'tanggal') > 0 AND list_position(names, 'tanggal') = len(names) THEN array_to_string(fields[list_position(names, 'tanggal'):], ';') WHEN list_position(names, 'tanggal') > 0 THEN fields[list_position(names, 'tanggal')] END, '') AS tanggal,
           nullif(CASE WHEN list_position(names, 'jam') > 0 AND list_position(names, 'jam') = len(names) THEN array_to_string(fields[list_position(names, 'jam'):], ';') WHEN list_position(names, 'jam') > 0 THEN fields[list_position(names, 'jam')] END, '') AS jam,
           nullif(CASE WHEN list_position(names, direction) > 0 AND list_position(names, direction) = len(names) THEN array_to_string(fields[list_position(names, direction):], ';') WHEN list_position(names, direction) > 0 THEN fields[list_position(names, direction)] END, '') AS speed,
           nullif(CASE WHEN list_position(names, 'latency') > 0 AND list_position(names, 'latency') = len(names) THEN array_to_string(fields[list_position(names, 'latency'):], ';') WHEN list_position(names, 'latency') > 0 THEN fields[list_position(names, 'latency')] END, '') AS latency,
           nullif(CASE WHEN list_position(names, 'packet_loss') > 0 AND list_position(names, 'packet_loss') = len(names) THEN array_to_string(fields[list_position(names, 'packet_loss'):], ';') WHEN list_position(names, 'packet_loss') > 0 THEN fields[list_position(names, 'packet_loss')] END, '') AS packet_loss,
           nullif(CASE WHEN list_position(names, 'jitter') > 0 AND list_position(names, 'jitter') = len(names) THEN array_to_string(fields[list_position(names, 'jitter'):], ';') WHEN list_position(names, 'jitter') > 0 THEN fields[list_position(names, 'jitter')] END, '') AS jitter,
           nullif(CASE WHEN list_position(names, 'sit_person') > 0 AND list_position(names, 'sit_person') = len(names) THEN array_to_string(fields[list_position(names, 'sit_person'):], ';') WHEN list_position(names, 'sit_person') > 0 THEN fields[list_position(names, 'sit_person')] END, '') AS sit_person
    FROM text_lines
),
sheet AS (
    SELECT * FROM workbook_cells WHERE sheet_index = 1
),
book_header AS (
    SELECT file_id, col_index, max(lower(trim(cell_value))) AS name
    FROM sheet WHERE row_index = 1 GROUP BY ALL
),
book_dir AS (
    SELECT file_id,
           CASE WHEN bool_or(name = 'upload') THEN 'upload'
                WHEN bool_or(name = 'download') THEN 'download' END AS direction
    FROM book_header GROUP BY file_id
),
book_cells AS (
    SELECT c.file_id, c.row_index, h.name,
           CASE
             WHEN c.cell_type = 'n' AND h.name = 'tanggal' AND lower(coalesce(c.number_format, '')) LIKE '%d%'
                  AND lower(coalesce(c.number_format, '')) LIKE '%y%' AND try_cast(c.cell_value AS DOUBLE) IS NOT NULL
               THEN strftime(DATE '1899-12-30' + CAST(floor(try_cast(c.cell_value AS DOUBLE)) AS INTEGER), '%d/%m/%Y')
             WHEN c.cell_type = 'n' AND h.name = 'jam' AND lower(coalesce(c.number_format, '')) = 'h:mm'
                  AND try_cast(c.cell_value AS DOUBLE) IS NOT NULL
               THEN printf('%02d.%02d',
                           CAST(floor((CAST(round(try_cast(c.cell_value AS DOUBLE) * 1440) AS BIGINT) % 1440) / 60) AS INTEGER),
                           CAST((CAST(round(try_cast(c.cell_value AS DOUBLE) * 1440) AS BIGINT) % 1440) % 60 AS INTEGER))
             WHEN c.cell_type = 'n' AND h.name = 'jam' AND try_cast(c.cell_value AS DOUBLE) IS NOT NULL
               THEN printf('%.2f', try_cast(c.cell_value AS DOUBLE))
             ELSE c.cell_value
           END AS text
    FROM sheet c LEFT JOIN book_header h USING (file_id, col_index)
    WHERE c.row_index > 1
),
read_workbooks AS (
    SELECT b.file_id, CAST(b.row_index - 1 AS INTEGER) AS source_row, d.direction,
           max(text) FILTER (WHERE name = 'tanggal') AS tanggal,
           max(text) FILTER (WHERE name = 'jam') AS jam,
           CASE WHEN d.direction = 'upload' THEN max(text) FILTER (WHERE name = 'upload')
                WHEN d.direction = 'download' THEN max(text) FILTER (WHERE name = 'download') END AS speed,
           max(text) FILTER (WHERE name = 'latency') AS latency,
           max(text) FILTER (WHERE name = 'packet_loss') AS packet_loss,
           max(text) FILTER (WHERE name = 'jitter') AS jitter,
           max(text) FILTER (WHERE name = 'sit_person') AS sit_person
    FROM book_cells b LEFT JOIN book_dir d USING (file_id)
    GROUP BY b.file_id, b.row_index, d.direction
),
read_all AS (
    SELECT r.file_id, r.source_row, f.site_code, f.probe_code, f.file_kind, r.direction,
           r.tanggal, r.jam, r.speed, r.latency, r.packet_loss, r.jitter, r.sit_person,
           f.uploaded_at, f.superseded
    FROM read_delimited r JOIN file_catalog f USING (file_id) WHERE f.file_kind = 'csv'
    UNION ALL
    SELECT r.file_id, r.source_row, f.site_code, f.probe_code, f.file_kind, r.direction,
           r.tanggal, r.jam, r.speed, r.latency, r.packet_loss, r.jitter, r.sit_person,
           f.uploaded_at, f.superseded
    FROM read_workbooks r JOIN file_catalog f USING (file_id) WHERE f.file_kind = 'workbook'
),
current_lines AS (
    SELECT DISTINCT ON (file_id, source_row)
           file_id, source_row, site_code, probe_code, file_kind, direction,
           tanggal, jam, speed, latency, packet_loss, jitter, sit_person, uploaded_at
    FROM read_all WHERE NOT superseded
)
