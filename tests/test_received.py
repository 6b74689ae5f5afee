"""Received files against the csv module, and odd files written by hand for the check."""

import csv
import io
import os
import tempfile

import pytest

from netpulse.columns import TEXT_FIELDS
from netpulse.plans import measurement_jobs as jobs
from netpulse.sources import received

HEADER = b"Tanggal;Hari;Jam;upload;latency;packet_loss;jitter;sit_person\n"


def by_csv_module(file_id, content):
    """Rows of one text file: (file_id, source_row, direction, fields)."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return []
    records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]
    names = [h.strip().lower() for h in records[0]] if records else []
    speed = next((d for d in ("upload", "download") if d in names), None)
    if not speed:
        return []
    value = lambda r, n: (r[names.index(n)] if n in names and names.index(n) < len(r) else "") or None
    return [(file_id, i, speed, *[value(r, speed if n == "speed" else n) for n in TEXT_FIELDS]) for i, r in enumerate(records[1:], 1)]


def rows_of(raw):
    return sorted(tuple(r) for r in raw.select("file_id", "source_row", "direction", *TEXT_FIELDS).collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_text_files_equal_the_csv_module(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    inbox = spark.read.parquet(f"{base}/upload_inbox.parquet").where(received.is_text_file()).collect()
    want = sorted(row for r in inbox for row in by_csv_module(r.file_id, bytes(r.content)))
    assert want and rows_of(jobs.import_uploaded_files(spark, base).where("file_kind = 'csv'")) == want


# Made up for the test.
FILES = {
    "plain.csv": HEADER + b"01/07/2025;Selasa;09.00;12,5;3;0;1;4\n",
    "crlf.CSV": b"\xef\xbb\xbf" + HEADER.replace(b"\n", b"\r\n") + b"\r\n;;;;;;;\r\n1;x;9;2;3;4;5;\"a \"\"b\"\";\r\nc\"\r\n \r\n2;;;;;;;last",
    "quotes.csv": b'jam; DOWNLOAD ;sit_person\n"9";1;"never closed\n10;5" wide;"x"\n"";;""\n11;2;"";3\n12',
    "long.csv": b"upload;sit_person\n" + b'7;"' + b'""' * 50_000 + b'"\n' + b"8;" + b"y" * 200_000,
    "latin.csv": HEADER + "1;;;;;;;café".encode("latin-1"),
    "none.csv": b"",
    "blank.csv": b"\n\r\n\n",
    "head.csv": HEADER,
    "speedless.csv": b"Tanggal;Jam\n1;2\n",
    "cut.xlsx": b"PK\x03\x04 cut short",
    "text.xlsx": HEADER,
}


def test_odd_files_and_reasons(spark):
    files = [(i, "S", "P", name, bytearray(content)) for i, (name, content) in enumerate(FILES.items())]
    raw, unreadable = received.import_files(spark.createDataFrame(files, "file_id long, site_code string, probe_code string, file_name string, content binary"))
    got = rows_of(raw)
    at = {name: i for i, name in enumerate(FILES)}
    assert [r for r in got if r[0] == at["plain.csv"]] == [(at["plain.csv"], 1, "upload", "01/07/2025", "09.00", "12,5", "3", "0", "1", "4")]
    assert [(r[1], r[3], r[9]) for r in got if r[0] == at["crlf.CSV"]] == [(1, None, None), (2, "1", 'a "b";\r\nc'), (3, " ", None), (4, "2", "last")]
    assert [(r[4], r[5], r[9]) for r in got if r[0] == at["quotes.csv"]] == [("9", "1", '"never closed'), ("10", '5" wide', "x"), (None, None, None), ("11", "2", None), ("12", None, None)]
    assert [(r[5], len(r[9])) for r in got if r[0] == at["long.csv"]] == [("7", 50_000), ("8", 200_000)]
    assert {r[0] for r in got} == {at[n] for n in ("plain.csv", "crlf.CSV", "quotes.csv", "long.csv")}
    reasons = {list(FILES)[r.file_id]: r.reason for r in unreadable.collect()}
    assert reasons == {
        "latin.csv": "not UTF-8", "none.csv": "empty", "blank.csv": "empty", "speedless.csv": "no speed column", "cut.xlsx": "damaged", "text.xlsx": "damaged",
    }


def test_folder_gives_the_same_rows(spark, data_dir):
    inbox = spark.read.parquet(os.path.join(data_dir, "odd", "upload_inbox.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for r in inbox.collect():
        own = os.path.join(folder, f"site_code={r.site_code}", f"probe_code={r.probe_code}")
        os.makedirs(own, exist_ok=True)
        with open(os.path.join(own, f"{r.file_id}-{r.file_name}"), "wb") as file:
            file.write(bytes(r.content))
    columns = ["site_code", "probe_code", "source_row", "file_kind", "direction", *TEXT_FIELDS]
    rows = [[tuple(map(str, r)) for r in received.import_files(files)[0].select(columns).collect()] for files in (inbox, received.files_in_folder(spark, folder))]
    assert rows[0] and sorted(rows[0]) == sorted(rows[1])


def test_empty_inbox(spark, data_dir):
    inbox = spark.read.parquet(os.path.join(data_dir, "odd", "upload_inbox.parquet")).where("false")
    assert [t.count() for t in received.import_files(inbox)] == [0, 0]
