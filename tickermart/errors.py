"""Custom exceptions raised by jobs."""


class InputRejectedError(Exception):
    """A job rejected its input without making changes. Retrying will not help."""


class NoPriceFilesError(InputRejectedError):
    """The folder contains no matching price files."""


class UnreadableFileError(InputRejectedError):
    """A price file cannot be read in the format its name indicates."""


class MalformedLinesError(InputRejectedError):
    """A price file has lines that cannot be parsed as bars."""


class AmbiguousMatchError(InputRejectedError):
    """Multiple source rows in a batch match the same target row, so its updated prices are undefined."""


class UnsupportedValueError(InputRejectedError):
    """The database cannot store a value without altering it."""


class IncompleteCopyError(Exception):
    """A copied table's rows do not match the source. Rerunning the copy overwrites them."""


class ConcurrentWriteError(Exception):
    """Another job committed to the table first. No changes were made, and the job can be retried."""
