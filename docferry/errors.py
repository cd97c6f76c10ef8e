"""Exceptions that callers can handle individually. Invalid arguments raise ``ValueError``."""


class DocferryError(Exception):
    """Base class for docferry exceptions."""


class SourceNotFoundError(DocferryError):
    """The source table or files do not exist."""


class IncompleteOutputError(DocferryError):
    """The table, export or backup was started but has not been completed."""


class SinkExistsError(DocferryError):
    """The sink already exists and the job is not allowed to modify it."""


class SchemaConflictError(DocferryError):
    """A field has different types in the incoming documents and the target table."""


class ConcurrentWriteError(DocferryError):
    """Another run committed first. Nothing was changed, and the job is safe to retry."""


class VerificationError(DocferryError):
    """The written output does not reconcile with the input."""


class DuplicateKeysError(DocferryError):
    """A strict import found duplicate keys. ``report`` is the path to a Parquet list of them."""

    def __init__(self, report: str):
        super().__init__(f"the load repeats keys; they are listed in {report}")
        self.report = report
