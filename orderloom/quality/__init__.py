"""Data quality checks on staged and loaded data, for rules that file storage does not enforce."""
