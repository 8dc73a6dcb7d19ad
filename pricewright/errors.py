"""Exceptions raised for invalid job input."""


class DataError(ValueError):
    """Raised when the input data is unusable, e.g. no valid file, an all-null column or no training rows."""
