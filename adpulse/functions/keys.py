"""Stable keys and seeded pseudo-random values computed from row content.

Nothing here depends on partitioning or task order, so a rerun, a retried task
or a different cluster gives the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable_id64(*cols) -> Column:
    """A 64-bit id from the first 16 hex digits of the MD5 of the key text.

    The key columns are written as text and joined with an unlikely separator,
    so ``('a|b', 'c')`` and ``('a', 'b|c')`` differ. Never null.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return _hex16_to_long(F.md5(F.concat_ws("\u001f", *parts)))


def _hex16_to_long(digest: Column) -> Column:
    # Two 32-bit halves avoid the unsigned overflow of conv() on 16 digits.
    hi = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    lo = F.conv(F.substring(digest, 9, 8), 16, 10).cast("long")
    return F.shiftleft(hi, 32).bitwiseOR(lo)


def uniform(seed, *key_cols) -> Column:
    """A value in [0, 1) hashed from a seed and a row key; the same inputs give the same value."""
    parts = [_col(seed).cast("string")] + [_col(c).cast("string") for c in key_cols]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(2 ** 32))


def seeded_score(seed, *key_cols) -> Column:
    """A 64-bit pseudo-random score for ordering rows reproducibly under a seed."""
    parts = [_col(seed).cast("string")] + [_col(c).cast("string") for c in key_cols]
    return _hex16_to_long(F.md5(F.concat_ws("|", *parts)))


#: Campaign ids of the form ``CMP_`` + up to 13 digits are packed without hashing.
PACKABLE_CAMPAIGN = r"\ACMP_[0-9]{1,13}\z"


def fact_key_id(date_col, campaign_col) -> Column:
    """A 64-bit id for an advertising fact key (day, campaign id), never null.

    Ids of the usual form ``CMP_<digits>`` on days from 1970 to 2059 are packed
    losslessly: the digits, their count and the day number occupy separate bit
    fields of a non-negative long, so two such keys can never share an id.
    Other keys fall back to a hash with the sign bit set (a negative id), which
    cannot meet a packed one; uniqueness of those is checked when facts are
    written.
    """
    d = _col(date_col)
    c = _col(campaign_col)
    day = F.datediff(d, F.lit("1970-01-01").cast("date")).cast("long")
    digits = F.regexp_extract(c, r"\ACMP_([0-9]+)\z", 1)
    packable = c.rlike(PACKABLE_CAMPAIGN) & (day >= 0) & (day < 32768)
    packed = (F.shiftleft(digits.cast("long"), 19)
              .bitwiseOR(F.shiftleft(F.length(digits).cast("long"), 15))
              .bitwiseOR(day))
    hashed = stable_id64(d, c).bitwiseOR(F.lit(-(2 ** 63)).cast("long"))
    return F.when(packable, packed).otherwise(hashed)
