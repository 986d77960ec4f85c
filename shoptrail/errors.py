"""Exceptions raised when a job fails because of invalid or missing data."""


class DataError(ValueError):
    """Base class for data errors that abort a job."""


class EmptyLakeError(DataError):
    """The lake has no date partitions to read."""


class MissingDayError(DataError):
    """A requested day has no input, and no fallback day can be used."""


class MissingColumnsError(DataError):
    """An input file's header is missing a required column."""


class DropRateError(DataError):
    """A batch's drop rate during cleaning exceeded the threshold in strict mode."""


class LoadMismatchError(DataError):
    """The warehouse row count does not match the number of rows sent to it."""
