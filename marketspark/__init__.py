"""marketspark: market-data cleaning, storage and technical factors on Spark."""

__version__ = "0.1.0"
