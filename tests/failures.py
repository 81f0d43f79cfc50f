"""Fault injection for simulating a job crash at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class InjectedFailure(Exception):
    pass


@contextmanager
def stop_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a module's function or a class's method to raise `InjectedFailure` in place of the given call."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise InjectedFailure(name)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        yield
