"""Distribute this package to the executors so that Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tierwise.runtime import filesystem
from tierwise.runtime.workspace import ScratchSpace

PACKAGE_ROOT = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application.

    Skipped when the package runs from an archive, since `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not PACKAGE_ROOT.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(PACKAGE_ROOT.rglob("*.py")):
                archive.writestr(
                    source.relative_to(PACKAGE_ROOT.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{ScratchSpace(spark).folder}/{PACKAGE_ROOT.name}-source.zip"
        filesystem.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
