"""Writers for ranked word lists and text lines.

Results are plain ``word<TAB>count<LF>`` lines: no header, no quoting, no
escaping (the CSV writer would quote and escape, so the text writer is used
on a pre-built line).  Rows are range-partitioned on their position and
sorted within each partition, so the part files read in name order give
the lines in rank order while every task writes in parallel.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_URI = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*):(?://([^/:]*)(?::\d+)?)?(?=/|$)")


def _alternatives(path: str) -> list[str]:
    """``path`` with each choice of its ``{a,b}`` parts."""
    choice = re.search(r"\{([^{}]*)\}", path)
    if not choice:
        return [path]
    return [p for part in choice[1].split(",") for p in _alternatives(path[: choice.start()] + part + path[choice.end() :])]


def _located(path: str) -> tuple[str, str, list[str]]:
    """Scheme, host and folder names; a path without a scheme is in the default file system."""
    uri = _URI.match(path)
    if not uri:
        spark = SparkSession.getActiveSession()
        default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") if spark else "file:///"
        uri, rest = _URI.match(default), path
    else:
        rest = path[uri.end() :]
    scheme, host = uri[1].lower(), (uri[2] or "").lower()
    rest = os.path.abspath(rest) if scheme == "file" else os.path.normpath(f"/{rest}")
    return scheme, host, [name for name in rest.split("/") if name]


def check_output_path(input_path: str, output_path: str) -> None:
    """Refuse an output that equals or contains the input, or may do so, by the paths alone.

    Overwriting such an output would delete the input before it is read, so
    the check runs before anything is deleted or written. Ports are ignored,
    and an input pattern counts as every path that it could match.
    ``check_output`` also knows the files that a job will read."""
    scheme, host, target = _located(output_path)
    for path in _alternatives(input_path):
        from_scheme, from_host, names = _located(path)
        if (from_scheme, from_host) != (scheme, host) or len(names) < len(target):
            continue
        # A file system writes [^a] for what fnmatch calls [!a], and a backslash before a plain character.
        patterns = [name.replace("[^", "[!").replace("\\", "") for name in names]
        if all(fnmatchcase(there, pattern) or there == name for there, pattern, name in zip(target, patterns, names)):
            raise ValueError(f"output path {output_path!r} equals or contains the input {input_path!r}")


def _real_place(spark: SparkSession, path: str) -> tuple[str, ...]:
    """``_located`` with links and mount points followed, as far as the path exists."""
    scheme, host, names = _located(path)
    if scheme == "file":
        return ("file", "", *(name for name in os.path.realpath("/" + "/".join(names)).split("/") if name))
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    there, missing = fs.makeQualified(there), []
    while there.getParent() is not None and not fs.exists(there):
        missing.append(there.getName())
        there = there.getParent()
    scheme, host, names = _located(fs.resolvePath(there).toString())
    return (scheme, host, *names, *reversed(missing))


def check_output(output_path: str, *sources: DataFrame, input_paths: Iterable[str] = ()) -> None:
    """Refuse an output if any file that ``sources`` read lies at or below it, or
    one of ``input_paths``, which may be empty folders.

    The files are those of the frames' scans, whatever pattern or link led to
    them. Call it before anything is deleted or written."""
    for path in input_paths:
        check_output_path(path, output_path)
    for source in sources:
        spark = source.sparkSession
        target = _real_place(spark, output_path)
        files = [unquote(file) for file in source.inputFiles()]
        # A file in a local folder may be a link itself; elsewhere folders are enough.
        for path in {file if _located(file)[0] == "file" else os.path.dirname(file) for file in files}:
            if _real_place(spark, path)[: len(target)] == target:
                raise ValueError(f"output path {output_path!r} equals or contains the input {path!r}")


def check_outputs_apart(outputs: Iterable[str], inputs: Iterable[str]) -> None:
    """Refuse outputs that equal or contain any of ``inputs``, which are plain paths."""
    taken = {}
    for path in inputs:
        scheme, host, names = _located(path)
        taken |= {(scheme, host, *names[:depth]): path for depth in range(len(names) + 1)}
    for output in outputs:
        scheme, host, names = _located(output)
        if (scheme, host, *names) in taken:
            raise ValueError(f"output path {output!r} equals or contains the input {taken[scheme, host, *names]!r}")


def write_lines(
    df: DataFrame,
    path: str,
    order_col: str = "pos",
    line_col: str = "line",
    group_col: str | None = None,
    single_file: bool = False,
) -> None:
    """Write ``line_col`` as text lines in ``order_col`` order, replacing ``path``.

    With ``group_col`` each group gets its own sub-folder (``<group>=<value>``)
    whose part files read in name order give that group's lines in order.
    With ``single_file`` exactly one part file holds all lines.
    """
    keys = ([group_col] if group_col else []) + [order_col]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(1 if single_file else n, *keys).sortWithinPartitions(*keys)
    cols = [line_col] + ([group_col] if group_col else [])
    writer = ordered.select(*cols).write.mode("overwrite")
    if group_col:
        writer = writer.partitionBy(group_col)
    writer.text(path)


def ranked_lines(ranked: DataFrame, first: str = "word", second: str = "cnt") -> DataFrame:
    """``pos, line`` with line = first TAB second."""
    return ranked.select("pos", F.concat_ws("\t", F.col(first).cast("string"), F.col(second).cast("string")).alias("line"))


def write_counts(ranked: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ranked ``word, cnt, pos`` rows as ``word<TAB>count`` lines in pos
    order, replacing ``path``."""
    write_lines(ranked_lines(ranked), path, single_file=single_file)
