"""Where tasks reach the shared folder when they read and write files of their own format."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Hadoop's names for stores that Arrow knows under another one.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """``folder``, as Spark understands it, as a URI that Arrow's file systems open.

    A path without a scheme lies in the cluster's default file system.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    scheme = full.getScheme()
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{full.getAuthority() or ''}{full.getPath()}"
