"""Hashed surrogate keys.

A key is the standard padded base64 of the SHA-256 digest of the UTF-8
text of the business key: 44 characters, e.g. '1' hashes to
a4ayc/80/OGda4BO/1o/V0etpOqiLx1JwB5S3beHW0s=.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business key stored for the unknown member, and hashed for a missing
# foreign key by default.
UNKNOWN_KEY_TEXT = "-1"


def _hash_text(text: Column) -> Column:
    # sha2 yields hex; unhex restores the raw digest before base64.
    return F.base64(F.unhex(F.sha2(text, 256)))


def surrogate_key(col: Column | str) -> Column:
    """Dimension key of a business key; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return _hash_text(c.cast("string"))


def foreign_key(col: Column | str, literal_unknown: bool = False) -> Column:
    """Fact-side key of a business key.

    A NULL key hashes the text '-1' by default, which never equals the
    unknown member's literal key '-1'. With ``literal_unknown`` a NULL key
    becomes that literal, so it joins the unknown member.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    if literal_unknown:
        return F.when(c.isNull(), F.lit(UNKNOWN_KEY_TEXT)).otherwise(_hash_text(text))
    return _hash_text(F.coalesce(text, F.lit(UNKNOWN_KEY_TEXT)))


def timestamp_text(ts: Column | str) -> Column:
    """Text form of a UTC timestamp: 'YYYY-MM-DD HH:MM:SS[.fff|.ffffff]+00'.

    The fraction is left out when zero, has three digits for whole
    milliseconds and six otherwise. The session must run in UTC.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.date_format(c, "SSSSSS")
    fraction = (
        F.when(micros == F.lit("000000"), F.lit(""))
        .when(F.substring(micros, 4, 3) == F.lit("000"), F.concat(F.lit("."), F.substring(micros, 1, 3)))
        .otherwise(F.concat(F.lit("."), micros))
    )
    return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), fraction, F.lit("+00"))


def timestamp_key(ts: Column | str, literal_unknown: bool = False) -> Column:
    """Date key of the fact: the hash of the timestamp's text, '-1' if NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    text = timestamp_text(c)
    if literal_unknown:
        return F.when(c.isNull(), F.lit(UNKNOWN_KEY_TEXT)).otherwise(_hash_text(text))
    return _hash_text(F.coalesce(text, F.lit(UNKNOWN_KEY_TEXT)))
