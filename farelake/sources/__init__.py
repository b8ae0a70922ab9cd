"""Data sources and sinks: landing files, consolidated tables, partitioned tables, exports and scratch storage."""
