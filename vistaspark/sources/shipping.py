"""Making this package importable on executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

_SHIPPED: set[int] = set()


def ship_package(spark) -> None:
    """Add a zip of this package to the session's Python path, once per context.

    Executors that already import the package (installed on the cluster
    image) are unaffected; otherwise the zip lets UDFs unpickle.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="vistaspark-pkg-")
    target = os.path.join(folder, "vistaspark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(root):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
