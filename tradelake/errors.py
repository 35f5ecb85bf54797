"""Exceptions for data errors. Invalid arguments raise a plain ``ValueError``."""


class TradelakeError(ValueError):
    """Base class for dataset errors."""


class SchemaError(TradelakeError):
    """Raised when a dataset is missing required columns."""


class MissingDataError(TradelakeError):
    """Raised when a required table, series or price is missing."""


class TableExistsError(TradelakeError):
    """Raised when a write is rejected because the target already contains data."""


class ConcurrentWriteError(TradelakeError):
    """Raised when a write is aborted because a concurrent write committed first. It is safe to retry."""
