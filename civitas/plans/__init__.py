"""End-to-end jobs over a table root: reports, loads, maintenance and the SQL table function."""
