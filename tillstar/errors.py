"""Errors that callers are expected to handle."""


class LoadRejectedError(ValueError):
    """Raised when data violates a constraint of the load target. Nothing is written."""


class IncompleteLoadError(RuntimeError):
    """Raised when the tables belong to a load that has not completed."""
