"""Fault injection for simulating a job failure just before a commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from netweir.sources.files import Folder


@contextmanager
def stop_before_commit_of(table_name: str):
    """Inject a failure between writing and committing the table's files, and assert that the block raises it."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            raise OSError("stopped by the test")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception
    ) as exc_info:
        yield exc_info
    assert "stopped by the test" in f"{exc_info.value} {exc_info.value.__cause__}"
