"""Binary files that Spark tasks write into, and read from, a folder all machines share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI (or of an absolute path)."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator:
    """Write a file that gets its name only when complete, so a repeated task replaces it whole."""
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex[:8]}.part"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, path)
