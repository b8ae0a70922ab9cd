"""Models trained on trip data.

Each model first aggregates trips into weighted cells and iterates on those, so the number of scans is independent of
the number of iterations. Models are stored as small Parquet tables and applied as native column expressions.
"""
