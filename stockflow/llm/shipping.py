"""What a session needs before the operators here run on it."""

from __future__ import annotations

import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

import stockflow
from stockflow.session import checkpoint_dir

ARCHIVE = "stockflow_package.zip"


def ready(spark: SparkSession) -> None:
    """Register the shared checkpoint folder and send this package to the executors.

    Spark serves the archive to every executor, new ones included, so workers
    can import the kernels and keep their memory of words between tasks.
    """
    checkpoint_dir(spark)
    archive = Path(SparkFiles.getRootDirectory()) / "sent" / ARCHIVE
    if archive.exists():
        return
    archive.parent.mkdir(exist_ok=True)
    root = Path(stockflow.__file__).parent
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, path.relative_to(root.parent))
    spark.sparkContext.addPyFile(str(archive))
