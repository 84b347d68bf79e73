"""User-facing exceptions with actionable messages."""


class SalescastError(Exception):
    """Base class for this library's custom exceptions."""


class MissingInputError(SalescastError, FileNotFoundError):
    """An input file or table does not exist or was only partially written."""


class MissingColumnError(SalescastError, ValueError):
    """An input is missing a required column."""


class NoSeriesModelledError(SalescastError, ValueError):
    """No series was long enough to model, or every fit failed."""


class MalformedInputError(SalescastError, ValueError):
    """A file cannot be loaded without data loss or corruption."""
