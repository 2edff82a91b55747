"""Validation errors raised before a job starts processing."""


class InputError(ValueError):
    """Raised when an input is missing or lacks a required column."""
