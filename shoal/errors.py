"""Exceptions raised by jobs."""


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


class DataError(ValueError):
    """The requested result cannot be computed from the input data."""


class ConvergenceError(RuntimeError):
    """An iterative job reached its iteration limit without converging."""
