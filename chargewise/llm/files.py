"""Files that tasks write to shared storage.

Each attempt of a task writes under a name of its own, and only the names that successful tasks
return are ever read. So a task that is repeated after a lost executor, or run twice, does
no harm; its stray file is not part of the result.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file in ``folder``, a path or URI that all executors share. Returns its location, too."""
    location = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _resolve(location)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return location, system.open_output_stream(path, compression=None)


def read(location: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    system, path = _resolve(location)
    return system.open_input_file(path)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    # Spark writes file:/x where URIs have file:///x.
    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)
