"""Exceptions that abort a job."""


class KerbsideError(Exception):
    """Base class for the errors that this package raises explicitly."""


class SourceError(KerbsideError):
    """A source is missing, lacks a declared column or contains a file that cannot be loaded."""


class TableError(KerbsideError):
    """A stored table does not match its declared schema or was modified concurrently."""


class ImmutableLandingError(KerbsideError):
    """A month that has already landed would be overwritten with different content."""


class CalendarError(KerbsideError):
    """The date dimension would span an implausibly long range or has missing or duplicate dates."""


class QualityGateError(KerbsideError):
    """An enforced quality gate failed, blocking the next layer."""
