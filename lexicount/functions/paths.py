"""Column expressions over file-system paths and URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "scheme://authority" at the start of a URI; everything after it is the path.
_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*"

# A path component (folder or file name) that a Hadoop-style file reader skips.
_HIDDEN_COMPONENT = r"(^|/)[_.]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_part(uri: Column | str) -> Column:
    """The part of a URI after its scheme and host; plain paths pass through."""
    return F.regexp_replace(_col(uri), _SCHEME_AND_HOST, "")


def is_hidden_path(uri: Column | str) -> Column:
    """True when a folder or file name after the host starts with '_' or '.'.

    Such files (``_temporary/``, ``_logs/``, ``.crc`` side files) are skipped by
    file readers, so corpus jobs skip their rows too.
    """
    return path_part(uri).rlike(_HIDDEN_COMPONENT)


def drop_trailing_slash(path: Column | str) -> Column:
    """Remove one trailing '/'."""
    return F.regexp_replace(_col(path), "/$", "")


def path_ancestors(path: Column | str) -> Column:
    """Array of ``path`` itself and every prefix of it that ends before a '/'.

    ``hdfs://h/a/b.txt`` gives ``hdfs://h/a/b.txt``, ``hdfs://h/a``, ``hdfs://h``,
    ``hdfs:/`` and ``hdfs:``.  Matching a folder against these is an equi-join,
    so "every file below this folder" needs no prefix scan.
    """
    p = _col(path)
    parts = F.split(p, "/", -1)
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda k: F.array_join(F.slice(parts, 1, k), "/"),
    )
