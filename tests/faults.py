"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

import itertools

import pytest


class InjectedFailure(Exception):
    """Raised to simulate a failure."""


def fail_on_call(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    call_number: int,
    after: bool = False,
) -> None:
    """Make call ``call_number`` of ``target.name`` raise before it runs, or once it completes if ``after`` is set."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args):
        if next(call_counter) != call_number:
            return original(*args)
        if after:
            original(*args)
        raise InjectedFailure

    monkeypatch.setattr(target, name, wrapper)
