"""Exceptions raised for invalid job input or configuration."""


class InputError(ValueError):
    """The job cannot run with the given input or configuration."""


class MissingColumnError(InputError):
    """A table is missing a required column."""


class MissingClassError(InputError):
    """The training data is empty or has no rows for one of the classes."""


class MalformedForestError(InputError):
    """A node table doesn't describe a valid forest."""


class TooLargeError(InputError):
    """An input that must be small, such as a model or a field list, exceeds its size limit."""


class IncompleteTableError(InputError):
    """A stored table was only partially written."""
