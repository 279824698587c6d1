"""Order integration on Spark: EDIFACT and CSV orders to a validated star schema and reports."""

__version__ = "0.1.0"
