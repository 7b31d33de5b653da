"""Display names and normalised keys built from text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(first: Column | str, last: Column | str, strict: bool = False) -> Column:
    """``first || ' ' || last``.

    By default a NULL part reads as empty text, so a name is never NULL (the
    behaviour of a NULL-skipping ``concat``). With ``strict=True`` a NULL part
    makes the whole name NULL, the behaviour of Spark's ``concat``.
    """
    first, last = F.col(first) if isinstance(first, str) else first, \
        F.col(last) if isinstance(last, str) else last
    if strict:
        return F.concat(first, F.lit(" "), last)
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def normalised_email(email: Column | str) -> Column:
    """Trim surrounding white space (Unicode aware), then lower-case."""
    email = F.col(email) if isinstance(email, str) else email
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))
