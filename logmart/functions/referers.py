"""Traffic-source functions over the raw referer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Traffic-source keywords in priority order; ids 2-10 follow this order,
# 0 is "other" and 1 is direct traffic (referer "-").
REFERER_KEYWORDS = ["baidu", "google", "weibo", "100rmb", "blog", "cnodejs", "weixin", "duowan", "cloud"]

# What referers from the site's own pages start with, before the path.
SITE = "https://www.site.example"


def linking_page(referer: Column, site: str = SITE) -> Column:
    """The path of the site's own page that a request came from; null when it came from elsewhere."""
    return F.when(referer.startswith(f"{site}/"), F.substring(referer, F.lit(len(site) + 1), F.length(referer)))


def from_outside(referer: Column, site: str = SITE) -> Column:
    """Whether a page outside the site led to the request: neither direct traffic nor a link within the site."""
    return F.coalesce((referer != "-") & ~referer.startswith(f"{site}/"), F.lit(False))


def referer_source_label(referer: Column) -> Column:
    """First keyword found with at least one character before and after it, else ``other``.

    Case-sensitive; ``-`` and null are ``other``.
    """
    label = F.lit("other")
    for keyword in reversed(REFERER_KEYWORDS):
        label = F.when(referer.like(f"_%{keyword}%_"), F.lit(keyword)).otherwise(label)
    return label


def referer_source_id(referer: Column) -> Column:
    """1 for ``-``; 2-10 for the first keyword found anywhere; else 0 (null included)."""
    source = F.lit(0)
    for position in range(len(REFERER_KEYWORDS) - 1, -1, -1):
        keyword = REFERER_KEYWORDS[position]
        source = F.when(referer.contains(keyword), F.lit(position + 2)).otherwise(source)
    return F.when(referer == "-", F.lit(1)).otherwise(F.coalesce(source, F.lit(0))).cast("int")
