"""Readers of the raw inputs: landed line tables, file manifests, CSV files and holiday API responses."""
