"""The range-partitioned clean equals the per-series window clean."""

import os

import pytest

from netpulse.operators import cleaning
from netpulse.sources import ingest
from netpulse.sources.measurements import read_all
from netpulse.sources.tables import inputs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_range_partitioned_clean_matches(spark, data_dir, scale):
    t = inputs(spark, os.path.join(data_dir, scale))
    current = ingest.current_lines(read_all(t["readings"], t["files"], t["cells"])).cache()
    cols = cleaning.CLEAN_COLUMNS
    want = sorted(tuple(r) for r in cleaning.clean_measurements(current).select(*cols).collect())
    # every series spans several weeks, so each is stitched from several chunks
    got = sorted(tuple(r) for r in cleaning.clean_measurements(current, split_series=True).select(*cols).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:5] == b[:5]
        for x, y in zip(a[5:], b[5:]):
            assert (x is None and y is None) or x == pytest.approx(y)
