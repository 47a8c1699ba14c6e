"""Text normalization for name search and duplicate detection.

Spark has no Unicode normalization function, so NFKD decomposition runs in
a vectorized pandas UDF (Arrow batches, one call per batch).  Everything
after it -- removing combining marks, lower-casing and collapsing white
space -- is built-in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfkd(text: pd.Series) -> pd.Series:
    """Unicode NFKD form of each value (NULL stays NULL)."""
    return text.map(lambda s: unicodedata.normalize("NFKD", s) if isinstance(s, str) else None)


def normalize_name(c: str | Column) -> Column:
    """NFKD, combining marks removed, lower-cased, white-space runs made one space, trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    no_marks = F.regexp_replace(nfkd(c), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(no_marks), r"\s+", " "))
