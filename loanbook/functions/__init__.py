"""Column-level functions: measures on loan data and CSV field parsers."""
