"""Readers: stored tables, raw JSON uploads and JDBC databases."""
