"""Paths of source files below the folder that a job reads."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]+:(//)?")


def relative_path(path: Column, root: str) -> Column:
    """The part of a file's path after the folder `root`, which may be a URI, and its separator."""
    folder = _SCHEME.sub("", root) if _SCHEME.match(root) else os.path.abspath(root)
    marker = folder.rstrip("/") + "/"
    return F.substring(path, F.instr(path, F.lit(marker)) + F.lit(len(marker)), 1 << 30)
