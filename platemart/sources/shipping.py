"""Distribute this library to Python workers so it only needs to be installed on the driver."""

from __future__ import annotations

import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, once per application.

    Skipped if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    context = spark.sparkContext
    with _lock:
        if context in _shipped_contexts or not _PACKAGE.is_dir():
            return
        # Serve the archive from the SparkFiles root directory, which has the same lifetime as the application.
        path = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"platemart-{uuid.uuid4().hex}.zip",
        )
        path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(path, "w") as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
                )
        context.addPyFile(str(path))
        _shipped_contexts.add(context)
