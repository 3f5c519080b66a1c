"""Readers: the project tables, bronze files, databases and the quote feed."""
