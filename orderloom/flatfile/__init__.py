"""Parsing and validation of the CSV files in a flat-file feed."""
