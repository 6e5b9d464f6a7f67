"""Readers and writers for CSV files, table stores, the catalog and shared scratch space."""
