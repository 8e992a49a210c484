"""Travel-demand analytics on Spark: from raw feeds to scores, forecasts and marketing recommendations."""

__version__ = "0.3.0"
