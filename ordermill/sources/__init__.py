"""Readers for source exports: tables, the shared drive and CSV files with headers."""
