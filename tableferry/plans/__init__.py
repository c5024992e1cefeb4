"""Jobs that chain operators and write their results: scans, work lists and migration runs."""
