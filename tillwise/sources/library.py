"""Distribute this package to executors so that Python workers can import it."""

import io
import zipfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from tillwise.sources import files
from tillwise.sources.scratch import shared_scratch_dir


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors via the shared scratch directory, once per session."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = (
        f"{shared_scratch_dir(spark).rstrip('/')}/tillwise/library-{uuid4().hex}.zip"
    )
    file_system, hadoop_path = files.resolve_path(spark, zip_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(zip_path)
