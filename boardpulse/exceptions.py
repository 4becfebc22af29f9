"""Exceptions raised by Boardpulse jobs."""


class BoardpulseError(Exception):
    """Base class for all errors explicitly raised by the library."""


class SchemaMismatchError(BoardpulseError):
    """A declared column is missing from the input or has the wrong data type."""


class NoLogsError(BoardpulseError):
    """The reporting period has no log rows."""


class AnomalyError(BoardpulseError):
    """A report triggered alerts while ``fail_on_alert`` was enabled."""


class WriteConflictError(BoardpulseError):
    """Another writer has already committed the target file or table version."""


class DatabaseWriteError(BoardpulseError):
    """A database write failed, leaving the target table unchanged."""


class ConvergenceError(BoardpulseError):
    """An iterative job reached its iteration limit before converging to the required tolerance."""


class ConfigurationError(BoardpulseError):
    """A required session setting or path is not configured."""
