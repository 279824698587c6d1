"""The stored star schema: its tables, views, run log and quarantine."""
