"""Loan-portfolio analytics on Apache Spark: validation, risk features, scoring, reporting and streaming."""

__version__ = "0.1.0"
