"""Readers and writers for inbox folders, Parquet exports, staging CSV and scratch space."""
