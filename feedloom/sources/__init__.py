"""Readers that parse landed files into lines, rows, records and documents."""
