"""Files that tasks write to and read from a folder which all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_output(folder: str, name: str):
    """Create ``folder/name`` for writing; the folder is a path or a URI that Arrow's file systems know."""
    system, path = _located(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}", compression=None)


def open_input(folder: str, name: str):
    """Open ``folder/name`` for reading at any position."""
    system, path = _located(folder)
    return system.open_input_file(f"{path}/{name}")


def attempt_name(suffix: str) -> str:
    """A file name that no other task attempt uses, so a repeated task never touches a finished file."""
    return f"{uuid.uuid4().hex}{suffix}"


def _located(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/").rstrip("/")
    system, path = fs.FileSystem.from_uri(folder)
    return system, path.rstrip("/")
