"""File listings, so that a run reads only files that no earlier run has taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """``path`` of every data file in ``folder`` and below whose name matches ``pattern``; no content is read.

    Names that begin with ``_`` or ``.``, such as logs and markers, are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    try:
        return files.load(folder).select("path")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "path string")
