"""Fault injection helpers that simulate task and commit failures."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from flightmart.sources.files import FileSystemClient


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost by the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def fail_before_commit():
    """Fail the job after it has written its data but before it commits."""
    return _inject_commit_failure(publishes=False)


def fail_after_commit():
    """Fail the job after its commit succeeds but before the commit is acknowledged."""
    return _inject_commit_failure(publishes=True)


@contextmanager
def _inject_commit_failure(publishes):
    original_create, has_failed = FileSystemClient.create, False

    def create_with_failure(*args):
        nonlocal has_failed
        if publishes or has_failed:
            original_create(*args)
        if not has_failed:
            has_failed = True
            raise OSError("stopped by the test")

    with patch.object(FileSystemClient, "create", create_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
