"""Readers for raw tables, JSON and delimited files, and file selection."""
