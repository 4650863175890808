"""Text expressions: Unicode-aware trimming and tag normalization.

Spark's ``trim`` removes only the space character; these helpers remove any
Unicode white space. Tag normalization needs Unicode NFKC, which Spark SQL
has no built-in for, so it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Java regex for outer white space in the Unicode sense.
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# Code points with the Unicode White_Space property.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE_RUN = re.compile("[" + re.escape(UNICODE_WHITE_SPACE) + "]+")


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def normalize_tag_text(s: str | None) -> str | None:
    """NFKC, then lower-case mapping, then collapse and trim white space.

    Lower-case mapping is not case folding: 'ß' stays 'ß'. Returns None for
    null input or text that is empty after normalizing.
    """
    if s is None:
        return None
    t = unicodedata.normalize("NFKC", s).lower()
    t = _SPACE_RUN.sub(" ", t).strip(" ")
    return t or None


@pandas_udf(StringType())
def normalize_tag(tags: pd.Series) -> pd.Series:
    """Vectorized tag normalization (see ``normalize_tag_text``)."""
    return tags.map(normalize_tag_text, na_action="ignore")
