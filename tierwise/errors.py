"""Exceptions that callers can handle."""


class InvalidInputError(ValueError):
    """Raised when a table or file is missing required columns or rows."""


class NotFittedError(RuntimeError):
    """Raised when predicting with or saving a model that has not been fitted."""
