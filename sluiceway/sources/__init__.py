"""Readers: tables, text, delimited and JSON files, databases, message logs, tailed files."""
