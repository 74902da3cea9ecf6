"""Fault injection helpers. They intercept renames, because the library commits every write with a rename."""

import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest

from orderwake.sources.filesystem import HadoopPath


def wait_until(condition: Callable[[], object], timeout_seconds: float = 90) -> None:
    """Wait for a background job by polling until `condition` is true. Fail on timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def fail_before_rename(target: str) -> AbstractContextManager:
    """Inject and expect a failure just before the block's first rename to a path containing `target`."""
    return _inject_rename_failure(target, completes=False)


def fail_after_rename(target: str) -> AbstractContextManager:
    """Inject and expect a failure just after the block's first rename to a path containing `target`."""
    return _inject_rename_failure(target, completes=True)


@contextmanager
def _inject_rename_failure(target: str, completes: bool) -> Iterator[None]:
    original_move_to = HadoopPath.move_to

    def move_or_fail(source: HadoopPath, destination: HadoopPath) -> None:
        if completes or target not in destination.uri:
            original_move_to(source, destination)
        if target in destination.uri:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopPath, "move_to", move_or_fail)
        yield
