"""Exceptions raised when a job cannot proceed."""


class MigrationError(Exception):
    """A job, or the migration of a single object, cannot proceed safely."""


class InvalidMappingError(MigrationError):
    """The mapping is missing a column or specifies a disallowed target catalog."""


class CircularViewDependencyError(MigrationError):
    """The views in scope have a dependency cycle, so there is no valid creation order."""
