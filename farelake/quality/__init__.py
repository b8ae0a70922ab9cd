"""Data quality metrics and diagnostics. These checks never block a run or modify source data."""
