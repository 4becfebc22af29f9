"""Fault injection for simulating a job failure just before a table commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from boardpulse.sources.files import Files

SIMULATED_FAILURE_MESSAGE = "a stop that is made up for the test"


@contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Expect the block to commit to ``table``, and fail it after the data files are written."""
    original_publish_text = Files.publish_text

    def publish_or_fail(fs: Files, path: str, text: str) -> None:
        if f"/{table}/_versions/" in path:
            raise OSError(SIMULATED_FAILURE_MESSAGE)
        original_publish_text(fs, path, text)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match=SIMULATED_FAILURE_MESSAGE
    ):
        monkeypatch.setattr(Files, "publish_text", publish_or_fail)
        yield
