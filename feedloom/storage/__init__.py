"""Storage layer: Parquet tables with atomic writes, organized into warehouse layers."""
