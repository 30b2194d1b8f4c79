"""A Spark data lake of coin prices and search interest, from API responses to forecasts."""

__version__ = "0.1.0"
