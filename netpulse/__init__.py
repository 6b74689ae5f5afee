"""netpulse: cleaning, forecasting and evaluation of network-quality time series on Spark.

Every operator is a function from DataFrames to a DataFrame. Series are keyed by
(site_code, probe_code, direction); a long-form metric frame adds ``metric``.
"""

__version__ = "0.1.0"
