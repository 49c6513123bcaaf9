"""DataFrame operators: scans, sequences, windows, joins, vectors, wide-column tables and layout."""
