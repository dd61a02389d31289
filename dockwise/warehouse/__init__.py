"""Warehouse storage layer: keyed Parquet tables with atomic commits."""
