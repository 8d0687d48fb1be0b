"""Monthly liquor market shares from business invoice lines, on Spark."""

__version__ = "0.1.0"
