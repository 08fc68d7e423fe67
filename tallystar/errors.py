"""Exceptions that abort a run."""

from collections.abc import Mapping


class ValidationError(ValueError):
    """Raised when data fails pre-write validation. The message lists every violation."""


class WriteError(OSError):
    """Raised when tables cannot be created or written. ``failures`` maps each to its cause; the message lists all."""

    def __init__(self, failures: Mapping[str, BaseException]):
        self.failures = dict(failures)
        super().__init__("; ".join(map(self.describe, self.failures)))

    def describe(self, table_name: str) -> str:
        """Format a failed table's name and error, without the stack trace."""
        return f"{table_name}: {self.failures[table_name]}".partition("\n\tat ")[0]
