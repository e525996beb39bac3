"""Readers for the member and log tables, scoring-data cleaning, and list writers."""
