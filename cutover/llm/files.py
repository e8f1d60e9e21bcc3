"""Binary files in the cluster's shared storage, written and read by tasks.

Spark has no writer for arbitrary binary formats, so tasks write such files
through pyarrow's file systems, which take the same URIs (``file:``, ``hdfs:``,
``s3:``, plain paths). A task attempt writes under a name of its own; only files
named by attempts that succeeded are listed in the job's manifest table, so
a lost executor or a repeated task leaves nothing that a reader would see.
"""

from __future__ import annotations

import contextlib
import posixpath
import uuid

from pyarrow import fs


@contextlib.contextmanager
def create(folder: str, stem: str, suffix: str):
    """A new binary file in ``folder`` under a unique name; yields ``(stream, uri)``."""
    name = f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(posixpath.join(path, name), compression=None) as out:
        yield out, posixpath.join(folder, name)


def open_file(uri: str):
    """A seekable binary reader."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
