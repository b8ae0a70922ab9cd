"""Pipeline jobs that process monthly files from the landing zone through the bronze, silver and gold layers."""
