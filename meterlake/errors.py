"""Exceptions that abort a job to prevent it from publishing incorrect data."""


class LakeError(Exception):
    """Base class for errors raised by this library."""


class DuplicateKeyError(LakeError):
    """A lookup table has duplicate keys, so joining it would multiply rows."""


class SchemaError(LakeError):
    """The data's columns or types do not match the expected schema."""


class ReconciliationError(LakeError):
    """Row counts or totals differ between two datasets that must match."""


class IncompleteDatasetError(LakeError):
    """A dataset is missing or its write did not complete."""


class ConvergenceError(LakeError):
    """A solver reached its iteration limit without converging, so the model is unreliable."""
