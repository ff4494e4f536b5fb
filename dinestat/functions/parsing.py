"""Column expressions that turn raw feed text into typed values.

Every rule maps anything it does not recognise to NULL and never drops a
row. "Blank" means the space character; digits are ASCII digits.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .measures import _col

# A rating: one digit, an optional '.digit', optionally '/5' with blanks
# allowed around the slash. Values outside 0..5 are rejected afterwards.
RATING_PATTERN = r"^([0-9](\.[0-9])?) *(/ *5)?\z"
# A count: plain digits, or digits grouped in thousands by commas.
COUNT_PATTERN = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\z"
YES, NO = "Yes", "No"


def clean_text(raw: Column | str) -> Column:
    """Trimmed text; empty becomes NULL; inner text is kept as is."""
    t = F.trim(_col(raw))
    return F.when(t != "", t)


def is_missing(raw: Column | str) -> Column:
    """True for NULL or for text that is empty after trimming."""
    return F.coalesce(F.trim(_col(raw)) == "", F.lit(True))


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def matching_text(raw: Column | str) -> Column:
    """Text to match names by: letter case, outer blanks and the way an accent
    is encoded don't count. Spark has no Unicode normalization of its own."""
    return _composed(F.trim(F.lower(_col(raw))))


def clean_flag(raw: Column | str) -> Column:
    """'yes' / 'no' in any case, padded or not, become 'Yes' / 'No'."""
    t = F.lower(F.trim(_col(raw)))
    return F.when(t == "yes", YES).when(t == "no", NO)


def clean_rating(raw: Column | str) -> Column:
    """A rating out of 5 such as '4.1/5', '3.8 /5', '4' or '5/5' as a double."""
    t = F.trim(_col(raw))
    value = F.when(t.rlike(RATING_PATTERN), F.regexp_extract(t, RATING_PATTERN, 1).cast("double"))
    return F.when((value >= 0) & (value <= 5), value)


def clean_count(raw: Column | str) -> Column:
    """A non-negative integer such as '250', ' 250 ' or '1,200' as a long."""
    t = F.trim(_col(raw))
    return F.when(t.rlike(COUNT_PATTERN), F.regexp_replace(t, ",", "").try_cast("long"))


def row_hash(raws: list[Column | str]) -> Column:
    """A 64-bit hash of raw fields, equal for identical fields. Each value is
    preceded by its NULL flag, so a NULL and a shifted value never collide."""
    parts = []
    for r in raws:
        c = _col(r)
        parts += [c.isNull(), c]
    return F.xxhash64(*parts)
