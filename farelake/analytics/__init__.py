"""Demand, revenue and traffic analyses. Each takes trips with period columns from bronze, silver or a table."""
