"""Analyst reports on the gold layer: two KPI reports and six insights, available as DataFrames, CSV files and SQL."""
