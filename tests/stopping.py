"""Inject a failure just before one of a job's commits to simulate a node crash."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from opsflow.sources.commits import CommitLog


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to ``table``, fail the next one, and assert that the block raises."""
    original_commit = CommitLog.commit
    attempts = count()

    def commit_or_fail(log: CommitLog, *args, **kwargs):
        if log.path.endswith(f"/{table}") and next(attempts) == after:
            raise OSError("stopped by the test")
        return original_commit(log, *args, **kwargs)

    with patch.object(CommitLog, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by"
    ):
        yield
