"""Distribute this package to the executors for use in Python tasks."""

import io
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyhouse.scratch import Scratch
from tallyhouse.sources.files import Files

PACKAGE = Path(__file__).parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute the package so that executors can import it without installing it.

    If the package was imported from an archive, it was already distributed with `--py-files`.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in sorted(PACKAGE.rglob("*.py")):
            archive.write(file, file.relative_to(PACKAGE.parent))
    path = f"{Scratch(spark).folder}/{PACKAGE.name}-{uuid4().hex}.zip"
    fs = Files(spark, path)
    fs.publish_bytes(path, buffer.getvalue())
    sc.addPyFile(fs.absolute(path))
    _shipped_contexts.add(sc)
