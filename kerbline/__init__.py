"""Road-safety analytics on Spark, built on crashes matched to street segments."""

__version__ = "0.1.0"
