"""Small binary files in a folder that the driver and all executors share."""

from __future__ import annotations

import io
import re

import numpy as np
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's address, as Spark writes it (``file:/x``, ``hdfs://...``, ``/x``)."""
    local = re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(uri)


def write_arrays(folder: str, name: str, /, **arrays: np.ndarray) -> None:
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    held = io.BytesIO()
    np.savez(held, **arrays)
    with system.open_output_stream(f"{path}/{name}") as f:
        f.write(held.getbuffer())


def read_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    system, path = locate(folder)
    with system.open_input_file(f"{path}/{name}") as f:
        with np.load(io.BytesIO(f.read())) as found:
            return dict(found)
