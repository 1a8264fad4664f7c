"""Column expressions for file names and paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)


def is_hidden(file_name: Column) -> Column:
    """Check whether a file is hidden and should not be read as input, such as ``_SUCCESS`` or ``.a.txt.swp``."""
    return file_name.startswith("_") | file_name.startswith(".")


def base_name(path: Column | str) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def dirname(path: Column | str) -> Column:
    """Return a path without its last component."""
    return left(path, length(path) - length(base_name(path)) - 1)


def parent_dir_name(path: Column | str) -> Column:
    """Return the name of a file's parent directory."""
    return substring_index(substring_index(path, "/", -2), "/", 1)


def percent_decode(name: Column) -> Column:
    """Decode a percent-encoded file URI, treating plus signs as literals rather than spaces."""
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)
