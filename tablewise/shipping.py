"""Make this package importable on Python workers.

Functions passed to ``mapInPandas`` and pandas UDFs are pickled by
reference to their module, so Python workers must be able to import
``tablewise``.  On a cluster, ship it with the application
(``spark-submit --py-files tablewise.zip`` or an installed package); in a
local session it is zipped once per Spark context and added with
``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    folder = tempfile.mkdtemp(prefix="tablewise-py-")
    archive = os.path.join(folder, "tablewise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
