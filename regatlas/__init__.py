"""Hardware register maps on Spark: from spreadsheets to queryable tables and IP-XACT XML."""

__version__ = "0.1.0"
