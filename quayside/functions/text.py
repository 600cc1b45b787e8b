"""Text normalisation for grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_country(col: Column | str) -> Column:
    """Country text without surrounding white space, in lower case.

    Spelling variants such as '  Spain ', 'SPAIN' and 'spain' group together.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
