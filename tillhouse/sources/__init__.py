"""Readers for tables, text files, the landing area, the click stream and the catalog."""
