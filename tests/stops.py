"""Fault injection helpers that interrupt a job mid-run to simulate a cluster failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest


class SimulatedInterruption(Exception):
    """Raised by a test to interrupt a running job."""


@contextmanager
def stopped_after(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject a failure after the nth call to a method completes and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_then_interrupt(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise SimulatedInterruption
        return result

    with mock.patch.object(owner, method, call_then_interrupt), pytest.raises(
        SimulatedInterruption
    ):
        yield
