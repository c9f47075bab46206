"""Exceptions raised by queuelens."""


class InputError(ValueError):
    """Raised when an input table, persisted stage or setting is invalid. The message explains what to fix."""
