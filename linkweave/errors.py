"""Custom exceptions raised by the library."""


class MissingDatasetError(FileNotFoundError):
    """An input table or workspace dataset is missing or only partially written."""


class SchemaError(ValueError):
    """An input is missing a required column or has a column type mismatch."""


class NotConvergedError(RuntimeError):
    """Component labelling did not converge within the iteration limit."""
