"""One spelling for all spellings of an article title."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.workers import ship_package_code

_ESCAPES = re.compile(rb"%([0-9A-Fa-f]{2})")


def article_name(title: str) -> str:
    """``title`` with percent escapes decoded once (unless that gives invalid UTF-8), single
    underscores for runs of spaces and underscores and none at the ends, in NFC, and with
    an upper-case first character where that is a single character."""
    try:
        title = _ESCAPES.sub(lambda m: bytes([int(m[1], 16)]), title.encode()).decode()
    except UnicodeDecodeError:
        pass
    title = unicodedata.normalize("NFC", re.sub("[ _]+", "_", title).strip("_"))
    first = title[:1].upper()
    return first + title[1:] if len(first) == 1 else title


def canonical_title(title: Column) -> Column:
    """``article_name`` of a title column.  Spark has no Unicode normalisation, so this runs in Python."""
    ship_package_code()

    @F.pandas_udf("string")
    def name(titles: pd.Series) -> pd.Series:
        return titles.map(article_name, na_action="ignore")

    return name(title)
