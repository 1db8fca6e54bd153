"""Case-insensitive text predicates as JVM-side column expressions.

The source data is dirty (mixed case, trailing blanks), so name parameters are
compared on lower-cased text.  Accented letters stay distinct from their plain
forms ('Å' never matches 'a').  Plain ``startswith``/``endswith``/``contains``
are used instead of LIKE patterns so a parameter holding ``%`` or ``_`` is
matched literally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_equals(c: Column | str, value: str) -> Column:
    return F.lower(_col(c)) == F.lower(F.lit(value))


def ci_trim_equals(c: Column | str, value: str) -> Column:
    """Equal ignoring case and leading or trailing blanks."""
    return F.lower(F.trim(_col(c))) == F.lower(F.trim(F.lit(value)))


def ci_in(c: Column | str, values: list[str]) -> Column:
    return F.lower(_col(c)).isin([v.lower() for v in values])


def ci_trim_in(c: Column | str, values: list[str]) -> Column:
    return F.lower(F.trim(_col(c))).isin([v.strip().lower() for v in values])


def ci_startswith(c: Column | str, prefix: str) -> Column:
    return F.startswith(F.lower(_col(c)), F.lower(F.lit(prefix)))


def ci_endswith(c: Column | str, suffix: str) -> Column:
    return F.endswith(F.lower(_col(c)), F.lower(F.lit(suffix)))


def ci_contains(c: Column | str, fragment: str) -> Column:
    return F.contains(F.lower(_col(c)), F.lower(F.lit(fragment)))
