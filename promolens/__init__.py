"""promolens: retail promotion analytics on Apache Spark.

The library turns a weekly SKU-level point-of-sale panel into data-quality
profiles, a fixed-effect demand baseline, promotion lift, stockout screens and
per-promotion cannibalization measures, with robust and clustered regressions
and significance tests. Every pass over rows runs as a Spark job; only small
k-by-k matrices and one-row summaries reach the Spark driver.
"""

__version__ = "0.1.0"
