"""Reports and regressors on a few rows with results worked out by hand."""

import datetime

from netpulse.operators import features

KEY = ("S", "P", "upload")
KEYS = "site_code string, probe_code string, direction string, "
MONDAY = datetime.datetime(2025, 3, 3, 9, 0)


def stamped(spark, rows, schema):
    """Rows whose column ``ts`` has no time zone."""
    return spark.createDataFrame([(*KEY, *r) for r in rows], KEYS + schema)


def test_history_regressors(spark):
    rows = [(0, 1, 9, 11.6), (1, 7, 10, 0.0)]
    got = features.history_regressors(stamped(spark, rows, "pos int, dow int, hour int, occupancy double")).orderBy("pos").collect()
    assert [tuple(r)[3:] for r in got] == [(0, 1.0, 9.0, 12.0, 1.0, 12.0), (1, 7.0, 10.0, 0.0, 0.0, 0.0)]
