"""Non-retryable errors caused by the data."""


class DataError(Exception):
    """Base class for errors that require corrected input rather than a retry."""


class MissingInput(DataError):
    """A required file or table does not exist."""


class MalformedInput(DataError):
    """A file contains a record that does not match the declared schema."""


class ConstraintViolation(DataError):
    """A load contains a duplicate key or is missing a required value."""


class WriteVerificationFailed(DataError):
    """The rows read back do not match the rows written."""


class QualityGateFailed(DataError):
    """At least one data quality check found violations."""


class UnsafeBatch(DataError):
    """Applying a batch now would lose or duplicate input."""
