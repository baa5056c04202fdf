"""User-facing exceptions for invalid input or configuration."""


class FinishlineError(ValueError):
    """Base class for all errors explicitly raised by the library."""


class MissingColumnError(FinishlineError):
    """An input table is missing a required column."""


class LeakageError(FinishlineError):
    """A column that leaks the label was passed as a feature."""


class MissingClassError(FinishlineError):
    """The training set does not contain both classes, so a model cannot be fitted."""


class MissingModelError(FinishlineError):
    """Scoring was requested before a model was saved."""


class MissingSharedDirectoryError(FinishlineError):
    """No shared directory accessible to all executors is configured."""


class UnexpectedHeaderError(FinishlineError):
    """A CSV header does not match the expected column names or order."""


class ConvergenceWarning(UserWarning):
    """The optimiser reached its iteration limit and returned the best solution found."""
