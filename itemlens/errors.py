"""Errors that say what is wrong with a job's input or set-up."""


class ItemlensError(Exception):
    """Base class of the errors that the library raises on purpose."""


class MissingInputError(ItemlensError, FileNotFoundError):
    """A dataset or stored artefact does not exist."""


class InvalidInputError(ItemlensError, ValueError):
    """An argument or dataset cannot be used: an unknown method, a missing column, no terms."""


class ConvergenceError(ItemlensError, ArithmeticError):
    """An iterative fit did not reach its tolerance, so there is no result that could be trusted."""


class SetupError(ItemlensError, RuntimeError):
    """The session or its environment lacks something that the job needs."""
