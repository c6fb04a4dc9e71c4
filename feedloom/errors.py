"""Custom exceptions raised by the library."""


class DataQualityError(Exception):
    """Raised when rows fail a data quality check. The target table is left unchanged."""


class MappingError(ValueError):
    """Raised when a client mapping is incomplete or references something missing from the data model."""
