"""Exceptions raised by jobs. A logged run is marked FAILED before the exception propagates to the caller."""


class NonRetryableLoadError(Exception):
    """The load cannot proceed with the current control tables or input; retrying without changes will not help."""


class ParameterError(NonRetryableLoadError):
    """A parameter is missing, ambiguous or unknown."""


class MissingHighWaterMarkError(NonRetryableLoadError):
    """A DELTA run has no previous successful run to resume from."""


class MalformedInputError(NonRetryableLoadError):
    """A strict load encountered malformed documents or entries."""

    def __init__(self, bad_documents: int, bad_entries: int, first_fetch_id: int):
        super().__init__(
            f"{bad_documents} unreadable documents and {bad_entries} unsound entries, "
            f"the first in fetch_id {first_fetch_id}"
        )
        self.bad_documents = bad_documents
        self.bad_entries = bad_entries
        self.first_fetch_id = first_fetch_id


class RequestsFailedError(ConnectionError):
    """Some of a run's API requests failed. The responses that were received are still landed and staged."""


class RowCountMismatchError(RuntimeError):
    """A copy or rewrite produced an unexpected row count and was not published."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table while this job was preparing its write."""
