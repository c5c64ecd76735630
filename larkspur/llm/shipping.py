"""Making this package importable for the Python functions that run on executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import larkspur

_ARCHIVE = "larkspur-code.zip"


def ship_package() -> None:
    """Give this package's code to the executors of the active session, once per application.

    It goes out the way ``--py-files`` does, so a cluster needs no installed copy.
    """
    context = SparkSession.active().sparkContext
    if any(name.endswith(_ARCHIVE) for name in context.listFiles):
        return
    root = os.path.dirname(os.path.abspath(larkspur.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="larkspur-code-"), _ARCHIVE)
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in sorted(os.walk(root)):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
