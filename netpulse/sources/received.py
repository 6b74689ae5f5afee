"""Read measurement files as they are received, from their bytes into the raw table of text fields.

Text files are cut into records and fields by column expressions, so a quoted field may hold separators and
line breaks. Spreadsheets are unpacked into cells and then read like landed ones. A file that can't be read
is set aside with a reason and never stops the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.columns import TEXT_FIELDS
from netpulse.functions.parsing import strip
from netpulse.session import new_table_path, write_table
from netpulse.sources.measurements import RAW_COLUMNS, read_workbooks
from netpulse.sources.workbooks import decode_contents

FILE_COLUMNS = ["file_id", "site_code", "probe_code", "file_name", "content"]

# A field in double quotes, in which a quote is doubled, or else all up to the next separator.
_FIELD = r'(?>"(?:[^"]++|"")*+"(?=;|\r?\n|\r?\z)|[^;\n]*+)'
_RECORD = rf"((?:{_FIELD};)*+{_FIELD})\r?(?:\n|\z)"
_QUOTED = r'\A"(?:[^"]++|"")*+"\z'
_BYTE_ORDER_MARK = "\ufeff"


def records(text: Column) -> Column:
    """The records of a delimited text, without those that have no character; each keeps its quotes."""
    found = F.transform(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1)), lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.filter(found, lambda r: r != "")


def fields(record: Column) -> Column:
    """The texts of a record's fields, without enclosing quotes. A quote that is never closed is ordinary text."""
    found = F.regexp_extract_all(F.concat(record, F.lit(";")), F.lit(f"({_FIELD});"), F.lit(1))
    return F.transform(
        found, lambda f: F.when(f.rlike(_QUOTED), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    )


def is_text_file(name: str = "file_name") -> Column:
    return F.lower(F.col(name)).endswith(".csv")


def read_text_files(files: DataFrame) -> DataFrame:
    """One row per data record of each text file, or one row with a ``reason`` for a file that can't be read.

    Reasons: ``not UTF-8``, ``empty`` (no record), ``no speed column``. Columns are found by trimmed header
    name, case ignored. An empty field is null, as is one that the header or the record lacks.
    """
    keys = ["file_id", "site_code", "probe_code"]
    text = F.col("content").cast("string")
    sound = files.select(*keys, F.when(F.is_valid_utf8(text), text).alias("text"))
    text = F.when(F.startswith("text", F.lit(_BYTE_ORDER_MARK)), F.substring("text", 2, 2**31 - 1)).otherwise(F.col("text"))
    cut = sound.select(*keys, records(text).alias("records"))
    names = F.transform(fields(F.get("records", F.lit(0))), lambda h: F.lower(strip(h)))
    cut = cut.select(*keys, "records", names.alias("names"))
    has = lambda name: F.array_contains("names", name)
    cut = cut.withColumn("direction", F.when(has("upload"), "upload").when(has("download"), "download"))
    reason = F.when(F.col("records").isNull(), "not UTF-8").when(F.size("records") == 0, "empty").when(F.col("direction").isNull(), "no speed column")
    data = F.when(reason.isNull(), F.slice("records", F.lit(2), F.greatest(F.size("records") - 1, F.lit(0))))
    rows = cut.select(*keys, "direction", "names", reason.alias("reason"), F.posexplode_outer(data).alias("at", "record"))
    # A readable file without data records has nothing to report.
    rows = rows.where(F.col("record").isNotNull() | F.col("reason").isNotNull()).withColumn("fields", fields(F.col("record")))

    def field(name: str) -> Column:
        wanted = F.col("direction") if name == "speed" else F.lit(name)
        value = F.get("fields", F.array_position("names", wanted).cast("int") - 1)
        return F.when(value != "", value).alias(name)

    return rows.select(*keys, (F.col("at") + 1).alias("source_row"), F.lit("csv").alias("file_kind"), "direction", *map(field, TEXT_FIELDS), "reason")


def read_spreadsheets(files: DataFrame) -> DataFrame:
    """Like :func:`read_text_files`, for spreadsheets. Reasons: ``damaged``, ``no speed column`` (also without any cell).

    The first sheet in the order of the workbook counts. The cells are written once.
    """
    cells = write_table(decode_contents(files.select("file_id", "content")), new_table_path(files.sparkSession, "received_cells"))
    read = read_workbooks(cells.where(F.col("reason").isNull()))
    heads = F.lower(F.trim("cell_value")).isin("upload", "download") & (F.col("sheet_index") == 1) & (F.col("row_index") == 1)
    seen = cells.groupBy("file_id").agg(F.max("reason").alias("damage"), F.max(heads).alias("has_speed"))
    keyed = files.select("file_id", "site_code", "probe_code")
    bad = keyed.join(seen, "file_id", "left").select(
        *keyed.columns, F.coalesce("damage", F.when(F.coalesce("has_speed", F.lit(False)), None).otherwise("no speed column")).alias("reason")
    )
    rows = read.where(F.col("direction").isNotNull()).join(keyed, "file_id")
    return rows.unionByName(bad.where(F.col("reason").isNotNull()), allowMissingColumns=True).withColumn("file_kind", F.lit("workbook"))


def import_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the raw table of all readable ``files`` (``FILE_COLUMNS``) and the table of unreadable ones; return both.

    The raw table has the columns of the landed files' raw table. Unreadable files come with ``file_id``,
    ``site_code``, ``probe_code`` and ``reason``. Both are parts of one written table, so each file is read once.
    """
    files = files.select(*FILE_COLUMNS)
    rows = read_text_files(files.where(is_text_file())).unionByName(read_spreadsheets(files.where(~is_text_file())))
    path = new_table_path(files.sparkSession, "received_files")
    rows.withColumn("readable", F.col("reason").isNull()).write.partitionBy("readable").parquet(path)
    written = files.sparkSession.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, readable boolean").parquet(path)
    return written.where("readable").select(*RAW_COLUMNS), written.where("NOT readable").select("file_id", "site_code", "probe_code", "reason")


def files_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All files below ``folder`` with ``FILE_COLUMNS``, for :func:`import_files`.

    Sites and probes are read from folder names such as ``site_code=JKT-0000001/probe_code=AP-01``, and null
    without them. A file's id is a hash of its path.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    code = lambda name: (F.col(name).cast("string") if name in found.columns else F.lit(None).cast("string")).alias(name)
    return found.select(F.xxhash64("path").alias("file_id"), code("site_code"), code("probe_code"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
