"""Suggest repairs for data that was rejected or set to null during loading. No tables are modified."""
