"""Scans of uploaded measurement files into one raw table of text fields.

Text files land as one row per line (``qos_readings``) with the file's header
kept on the file row (``qos_files``); spreadsheets land as one row per non-empty
cell (``workbook_cells``). Both are mapped by header *name*, never by position,
so upload and download files never mix columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.columns import TEXT_FIELDS

RAW_COLUMNS = [
    "file_id",
    "source_row",
    "site_code",
    "probe_code",
    "file_kind",
    "direction",
    *TEXT_FIELDS,
]

# Header names (trimmed, lower case) of the fields we keep, besides the speed column.
_NAMED = ["tanggal", "jam", "latency", "packet_loss", "jitter", "sit_person"]


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _direction(has_upload: Column, has_download: Column) -> Column:
    return F.when(has_upload, F.lit("upload")).when(has_download, F.lit("download"))


def file_catalog(files: DataFrame) -> DataFrame:
    """Per file: kind by suffix (case ignored), and whether a later file replaces it."""
    replaced = (
        files.where(F.col("replaces_file_id").isNotNull())
        .select(F.col("replaces_file_id").alias("file_id"))
        .distinct()
        .withColumn("superseded", F.lit(True))
    )
    return (
        files.select(
            "file_id",
            "site_code",
            "probe_code",
            "file_name",
            "header_line",
            "uploaded_at",
            F.when(F.lower(F.col("file_name")).endswith(".csv"), F.lit("csv"))
            .otherwise(F.lit("workbook"))
            .alias("file_kind"),
        )
        .join(replaced, "file_id", "left")
        .withColumn("superseded", F.coalesce(F.col("superseded"), F.lit(False)))
    )


def read_delimited(readings: DataFrame, files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split each landed text line on ';' and name its fields by its own file's header.

    Header names are trimmed and compared case-insensitively; a line with more
    fields than its header keeps the surplus in the last field. The speed field is
    whichever of upload and download the header names; it also sets
    ``direction``. Fields keep their exact text; an empty field is null.
    ``keep`` names further readings columns to pass through.
    """
    keep = list(keep or [])
    names = F.transform(F.split(F.col("header_line"), ";", -1), lambda h: F.lower(F.trim(h)))
    direction = _direction(
        F.array_contains(F.col("_names"), "upload"), F.array_contains(F.col("_names"), "download")
    )
    # Per file: the direction, the number of header fields and the 0-based
    # position of each named field.
    headers = files.select("file_id", names.alias("_names")).select(
        "file_id",
        direction.alias("direction"),
        F.size("_names").alias("_width"),
        *[(F.array_position("_names", n) - 1).cast("int").alias(f"_at_{n}") for n in _NAMED],
        (F.array_position("_names", direction) - 1).cast("int").alias("_at_speed"),
    )
    lines = readings.select(
        "file_id", "source_row", F.split(F.col("raw_line"), ";", -1).alias("_fields"), *keep
    ).join(headers, "file_id", "left")

    def field(name: str) -> Column:
        # The last header field takes the rest of the line, so free text holding
        # ';' stays whole in the last column.
        at = F.col(f"_at_{name}")
        rest = F.array_join(F.slice("_fields", at + 1, F.greatest(F.size("_fields") - at, F.lit(1))), ";")
        value = F.when((at >= 0) & (at == F.col("_width") - 1), rest).otherwise(F.get(F.col("_fields"), at))
        return _blank_to_null(value)

    return lines.select(
        "file_id",
        "source_row",
        "direction",
        field("tanggal").alias("tanggal"),
        field("jam").alias("jam"),
        field("speed").alias("speed"),
        *[field(n).alias(n) for n in ["latency", "packet_loss", "jitter", "sit_person"]],
        *keep,
    )


def _render_cell(name: Column) -> Column:
    """Text of one spreadsheet cell, as the same field of a text file would read."""
    value = F.col("cell_value")
    num = value.try_cast("double")
    fmt = F.lower(F.coalesce(F.col("number_format"), F.lit("")))
    is_num = F.col("cell_type") == "n"
    date_text = F.date_format(
        F.date_add(F.lit("1899-12-30").cast("date"), F.floor(num).cast("int")), "dd/MM/yyyy"
    )
    minutes = F.pmod(F.round(num * 1440.0).cast("long"), F.lit(1440))
    clock_text = F.format_string(
        "%02d.%02d", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int")
    )
    return (
        F.when(
            is_num & (name == "tanggal") & fmt.contains("d") & fmt.contains("y") & num.isNotNull(),
            date_text,
        )
        .when(is_num & (name == "jam") & (fmt == "h:mm") & num.isNotNull(), clock_text)
        .when(is_num & (name == "jam") & num.isNotNull(), F.format_string("%.2f", num))
        .otherwise(value)
    )


def read_workbooks(cells: DataFrame) -> DataFrame:
    """Turn sheet 1 of every spreadsheet into one text row per test row.

    Row 1 is the header; each later row with any cell becomes one row with
    ``source_row = row_index - 1``. Date serials (days after 1899-12-30) with a
    date format become dd/MM/yyyy; times with format h:mm are day fractions
    written HH.mm; other numbers in the time column are hours.minutes written
    with two decimals. Other cells keep their stored text.
    """
    sheet = cells.where(F.col("sheet_index") == 1).select(
        "file_id", "row_index", "col_index", "cell_type", "number_format", "cell_value"
    )
    header = (
        sheet.where(F.col("row_index") == 1)
        .groupBy("file_id", "col_index")
        .agg(F.max(F.lower(F.trim(F.col("cell_value")))).alias("name"))
    )
    direction = header.groupBy("file_id").agg(
        _direction(
            F.max((F.col("name") == "upload").cast("int")) == 1,
            F.max((F.col("name") == "download").cast("int")) == 1,
        ).alias("direction")
    )
    body = sheet.where(F.col("row_index") > 1).join(header, ["file_id", "col_index"], "left")
    rendered = body.withColumn("text", _render_cell(F.col("name")))

    def pick(name: str) -> Column:
        return F.max(F.when(F.col("name") == name, F.col("text"))).alias(name)

    rows = rendered.groupBy("file_id", "row_index").agg(
        *[pick(n) for n in _NAMED], pick("upload"), pick("download")
    )
    return rows.join(direction, "file_id", "left").select(
        "file_id",
        (F.col("row_index") - 1).cast("int").alias("source_row"),
        "direction",
        "tanggal",
        "jam",
        F.when(F.col("direction") == "upload", F.col("upload"))
        .when(F.col("direction") == "download", F.col("download"))
        .alias("speed"),
        "latency",
        "packet_loss",
        "jitter",
        "sit_person",
    )


def read_all(readings: DataFrame, files: DataFrame, cells: DataFrame) -> DataFrame:
    """Both scans, routed by file suffix, with file lineage, upload time and supersession."""
    catalog = file_catalog(files).drop("file_name", "header_line")
    csv_ids = catalog.where(F.col("file_kind") == "csv").select("file_id")
    book_ids = catalog.where(F.col("file_kind") == "workbook").select("file_id")
    text = read_delimited(readings.join(csv_ids, "file_id", "left_semi"), files)
    books = read_workbooks(cells.join(book_ids, "file_id", "left_semi"))
    both = text.unionByName(books)
    return both.join(catalog, "file_id").select(*RAW_COLUMNS, "uploaded_at", "superseded")


def read_measurements(readings: DataFrame, files: DataFrame, cells: DataFrame) -> DataFrame:
    """All uploaded files, text and spreadsheet, as one raw table of text fields.

    Repeated lines and superseded files are kept; ``ingest_measurement_files``
    removes them.
    """
    return read_all(readings, files, cells).select(*RAW_COLUMNS)
