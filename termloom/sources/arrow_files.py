"""Resolve Hadoop paths to PyArrow file systems for use in Python tasks, using the session's configuration."""

from urllib.parse import quote, unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps PyArrow S3 options to the equivalent Hadoop configuration keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system for a fully qualified ``path`` and the path within that file system.

    S3 uses the session's credentials, endpoint and region. HDFS reads the cluster's configuration files, and all
    other file systems use PyArrow's defaults.
    """
    hadoop_conf = spark._jsc.hadoopConfiguration()
    uri = urlsplit(quote(path, safe=":/@"))
    if uri.scheme in ("s3", "s3a", "s3n"):
        options = {
            name: hadoop_conf.get(key) or None for name, key in _S3_SETTINGS.items()
        }
        if not (options["region"] or options["endpoint_override"]):
            options["region"] = fs.resolve_s3_region(uri.netloc)
        return fs.S3FileSystem(**options), uri.netloc + unquote(uri.path)
    return fs.FileSystem.from_uri(uri.geturl())
