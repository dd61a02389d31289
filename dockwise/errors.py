"""Exceptions that callers or operators are expected to handle."""


class DockwiseError(Exception):
    """Base class for errors that the CLI prints without a stack trace."""


class EmptyInputError(DockwiseError, ValueError):
    """Raised when a job receives no rows, which indicates an upstream delivery failure."""

    def __init__(self, input_name: str):
        super().__init__(f"No {input_name} were delivered.")


class QualityError(DockwiseError, ValueError):
    """Raised when data violates an enforced quality gate or constraint."""


class NotLoadedError(DockwiseError, LookupError):
    """Raised when a table is read before any job has written it."""

    def __init__(self, table: str, location: str):
        super().__init__(
            f"Table {table} is not loaded yet in {location}; run the load first."
        )


class ConcurrentWriteError(DockwiseError):
    """Raised when another writer modifies a table before the current write commits."""
