"""Ship this package's Python sources to executors, which may not have it installed."""

import io
import zipfile
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from nightporter.sources.folders import Folder, OwnedFolder
from nightporter.sources.scratch import get_shared_folder

_PACKAGE = __package__.partition(".")[0]
_ship_lock = Lock()
# Each Arrow batch has several off-heap copies across the JVM and Python. The default is 64 MB.
_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


@cache
def _ship_package(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_OPTION, None) is None:
        spark.conf.set(_BATCH_OPTION, _BATCH_SIZE)
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
    folder = OwnedFolder(Folder(spark, get_shared_folder(spark)), prefix=f"{_PACKAGE}-")
    folder.remove_at_exit()
    archive_name = f"{folder.name}.zip"
    folder.write(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")


def ensure_package_shipped(df: DataFrame) -> DataFrame:
    """Ship the package to the executors once per session and return ``df`` unchanged.

    Also lowers the Arrow batch size, unless the session already configures one.
    """
    with _ship_lock:
        _ship_package(df.sparkSession)
    return df
