"""Request-line functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Static-asset extensions.
ASSET_EXTENSIONS = ["png", "jpg", "css", "js", "ico", "gif"]


def request_path(request: Column) -> Column:
    """Second white-space-separated token of the request line, query string included.

    Null when the request has only one token.
    """
    return F.nullif(F.get(F.split(request, r"\s+", -1), 1), F.lit(""))


def is_static_asset(path: Column, loose: bool = False) -> Column:
    """True when the whole path names a static asset.

    A path is an asset when it is at least one non-space character, a dot and
    one of the asset extensions; or ``/wp-`` and at least one more non-space
    character; or exactly ``/css/``.  The test is case-sensitive and a query
    string defeats the extension test.  ``loose=True`` lets any character
    stand for the dot, so ``/tech/nodejs`` counts as a script.  A null path
    is never an asset.
    """
    dot = "." if loose else r"\."
    extensions = "|".join(ASSET_EXTENSIONS)
    pattern = rf"^(?:\S+{dot}(?:{extensions})|/wp-\S+|/css/)\z"
    return F.coalesce(path.rlike(pattern), F.lit(False))
