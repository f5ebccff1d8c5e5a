"""Exceptions that jobs report to the user as one-line error messages."""


class LeewayError(Exception):
    """Base class of the errors raised by this package."""


class MissingInputError(LeewayError):
    """A required table, column, profile, model or setting is missing."""


class ModelError(LeewayError):
    """A model cannot be loaded or is incompatible with the input data."""


class SizeLimitError(LeewayError):
    """Data that must fit in a single process, such as a profile or a model list, exceeds its size limit."""


class DescriptionError(LeewayError):
    """A user-provided dataset spec is incomplete or inconsistent."""
