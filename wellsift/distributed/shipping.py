"""Ship this package to the executors so that tasks can import it without it being installed there."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wellsift.distributed.files import Folder
from wellsift.distributed.scratch import resolve_output_dir

PACKAGE_DIR = Path(__file__).parents[1]
ARCHIVE_NAME = "wellsift-tasks.zip"

_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and register it with `addPyFile`, unless it was already added or submitted as an archive."""
    sc = spark.sparkContext
    with _shipping_lock:
        if not PACKAGE_DIR.is_dir() or any(
            name.endswith(ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, resolve_output_dir(spark, None))
        folder.write(ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(folder.uri_of(ARCHIVE_NAME))
