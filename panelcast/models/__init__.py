"""Per-series estimators.

Each model fits one series' arrays inside a grouped pandas function, so Spark
distributes the series and each task only sees one series at a time. They
depend on NumPy only and are deterministic for a given seed.
"""
