"""Readers for tables and stored files."""
