"""Fault injection helpers that fail a job immediately before or after a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from regatlas.storage.folders import Location


class InjectedFailure(Exception):
    """Raised to simulate a job failure in tests."""


@contextmanager
def stop_before_commit(table: str, nth: int = 1) -> Iterator[None]:
    """Fail the `nth` write to a table after its data files are written but before they are committed."""
    with _fail_at_commit(table, nth, committed=False):
        yield


@contextmanager
def stop_after_commit(table: str, nth: int = 1) -> Iterator[None]:
    """Fail immediately after the `nth` write to a table is committed."""
    with _fail_at_commit(table, nth, committed=True):
        yield


def _fail_at_commit(table: str, nth: int, committed: bool):
    original_make_marker = Location.make_marker
    commit_counter = count(1)

    def make_marker_or_fail(marker: Location) -> None:
        should_fail = (
            f"/{table}/_commits/" in marker.uri().replace("/_log/", "/")
            and next(commit_counter) == nth
        )
        if committed or not should_fail:
            original_make_marker(marker)
        if should_fail:
            raise InjectedFailure(table)

    return patch.object(Location, "make_marker", make_marker_or_fail)
