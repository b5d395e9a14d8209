"""Distribute this package to executors so that Python tasks can import it."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from urllib.parse import quote

from pyspark.sql import SparkSession

from flightmart.sources.files import Folder
from flightmart.sources.scratch import new_scratch_path

PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's source files to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, since that means it was already
    distributed with ``--py-files``.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not PACKAGE_DIR.is_dir():
            return
        folder = Folder(spark, new_scratch_path(spark))
        archive_name = f"{PACKAGE_DIR.name}.zip"
        folder.create(archive_name, _zip_sources())
        sc.addPyFile(quote(f"{folder.address}/{archive_name}", safe="/:@"))
        _shipped_app_ids.add(sc.applicationId)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                file.relative_to(PACKAGE_DIR.parent).as_posix(), file.read_bytes()
            )
    return buffer.getvalue()
