"""Fault injection helpers that simulate crashes immediately before or after a commit."""

from unittest import mock

from tallyrank.sources.filesystem import HadoopPath


class InjectedFailure(Exception):
    """Raised to simulate a failure in a test."""


def crash_before_commit():
    """Fail a run after all its files are written, but before it is committed."""
    return mock.patch.object(
        HadoopPath, "make_marker", side_effect=InjectedFailure("before commit")
    )


def crash_after_commit():
    """Fail a run after it is committed, but before control returns to the caller."""
    commit = HadoopPath.make_marker

    def commit_and_crash(path):
        commit(path)
        raise InjectedFailure("after commit")

    return mock.patch.object(HadoopPath, "make_marker", commit_and_crash)
