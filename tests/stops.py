"""Fault injection that interrupts a job immediately before or after a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from spokework.storage.store import Change


@contextmanager
def stopped_at_commit(number: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure at the `number`-th commit and assert that it aborts the block."""
    original_commit = Change.commit
    call_counter = count(1)

    def commit_with_failure(change: Change) -> None:
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_commit(change)
        if should_fail:
            raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Change, "commit", commit_with_failure)
        yield
