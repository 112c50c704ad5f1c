"""General-ledger data pipelines on Spark: layered loads, reports, controls and streaming jobs."""

__version__ = "0.1.0"
