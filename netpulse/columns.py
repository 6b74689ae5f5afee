"""Canonical column names shared by all operators."""

SERIES = ["site_code", "probe_code", "direction"]
METRIC_KEYS = SERIES + ["metric"]

# Network metrics in their canonical order (also the pair order of correlations).
METRICS = ["upload", "download", "latency", "packet_loss", "jitter"]
# Numeric columns that cleaning fills: the metrics and the head count.
FILLED = METRICS + ["occupancy"]
# Raw text fields of a measurement line, after the header is mapped.
TEXT_FIELDS = ["tanggal", "jam", "speed", "latency", "packet_loss", "jitter", "sit_person"]
# Five external regressors, in model order.
REGRESSORS = ["dow", "hour", "occupancy", "is_peak", "occupancy_total"]
# Slot hours used for forecasts and for the peak-hour flag.
SLOT_HOURS = (9, 13, 17)
