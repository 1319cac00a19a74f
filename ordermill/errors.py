"""Exceptions raised by jobs."""

from collections.abc import Sequence


class OrdermillError(Exception):
    """Base class for all ordermill errors."""


class SettingsError(OrdermillError):
    """A setting is missing or invalid."""


class MissingInputError(OrdermillError):
    """An input does not exist or is missing a required column."""


class IncompleteRunError(OrdermillError):
    """Some tables were not written. ``outcomes`` covers every table in the run."""

    def __init__(self, message: str, outcomes: Sequence) -> None:
        super().__init__(message)
        self.outcomes = list(outcomes)
