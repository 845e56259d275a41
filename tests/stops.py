"""Inject a failure at a chosen step of a job to simulate a cluster crash."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException


class InjectedFailure(Exception):
    """Raised to abort a job at the patched step."""


@contextmanager
def inject_failure(owner: object, step: str, *, after: bool = False) -> Iterator[None]:
    """Patch `owner.step` to raise, and assert that the enclosed job fails there.

    The failure is raised before the step runs, or just after it if `after` is true.
    """
    original = getattr(owner, step)

    def failing_step(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, step, failing_step)
        with pytest.raises(
            (InjectedFailure, StreamingQueryException), match="stopped on purpose"
        ):
            yield
