"""Batch jobs. Each job runs in the caller's warehouse transaction and is safe to rerun."""


class JobRejectedError(ValueError):
    """Raised when a job request is invalid. Raising it inside a transaction leaves all tables unchanged."""
