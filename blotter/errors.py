"""Exception types that callers may want to handle separately."""


class BlotterError(Exception):
    """Base class for all errors raised by this library."""


class ConfigurationError(BlotterError):
    """A required session setting or argument is missing."""


class MissingTableError(BlotterError):
    """A table does not exist at the given path or has not been written to yet."""


class MissingBatchError(BlotterError):
    """The requested batch has not been landed."""


class MissingColumnsError(BlotterError):
    """A batch is missing required columns."""


class MissingModelError(BlotterError):
    """No model has been saved at the given location."""


class TooFewRowsError(BlotterError):
    """There is not enough history to fit a model."""


class ConcurrentWriteError(BlotterError):
    """Another writer committed after this one opened the table. Reopen it and retry."""


class RunAbortedError(BlotterError):
    """The run was aborted. The attempt is logged as failed and is not retried."""
