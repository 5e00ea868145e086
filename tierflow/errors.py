"""Exceptions that fail a job. Jobs never log a failure and continue."""


class TierflowError(Exception):
    """Base class for all tierflow exceptions."""


class ConfigurationError(TierflowError):
    """The session configuration or arguments prevent the job from running safely."""


class VerificationError(TierflowError):
    """Stored data does not match what was written, or rows were lost between two stages."""


class SchemaMismatchError(TierflowError):
    """Incoming columns or types do not match the target table's schema."""


class UnknownVersionError(TierflowError):
    """No table version exists for the requested version number or timestamp."""


class CommitConflictError(TierflowError):
    """A concurrent writer modified the table after this writer read it."""
