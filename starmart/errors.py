"""Exceptions that jobs raise instead of continuing with stale or partial data."""


class StarmartError(Exception):
    """Base class of the errors raised by this library."""


class ConfigurationError(StarmartError):
    """A required setting is missing or invalid."""


class MissingInputError(StarmartError):
    """An input file, directory or table does not exist."""


class RejectedInputError(StarmartError):
    """The amount of valid input is below the job's configured threshold."""


class SchemaError(StarmartError):
    """Columns are missing, ambiguous or of an unsupported type."""


class IntegrityError(StarmartError):
    """Tables are inconsistent, for example a foreign key has no matching dimension row."""


class PublishConflictError(StarmartError):
    """Another job concurrently modified a table that this job depends on."""


class DatabaseError(StarmartError):
    """A relational database connection, read or write failed."""


class ReadOnlyError(StarmartError):
    """An analyst's SQL statement is not a single read-only query."""
