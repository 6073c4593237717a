"""Errors raised by the library."""


class SessionbookError(Exception):
    """Base class for all errors that the library raises itself."""


class SchemaMismatchError(SessionbookError):
    """An input table is missing columns from its declared schema."""


class ConstraintViolationError(SessionbookError):
    """Rows violate a table's constraints; ``violations`` holds the row count per constraint."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.violations = violations
        details = ", ".join(f"{name}: {count}" for name, count in violations.items())
        super().__init__(f"{table} breaks its constraints ({details})")


class PublishConflictError(SessionbookError):
    """Another job published to the warehouse while this one was running."""


class RunFailedError(SessionbookError):
    """A job failed without publishing anything; the original error is its ``__cause__``."""
