"""Reports on the run log and on how master data changed over time."""
