"""String expressions for names, titles and contact details."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)


def gender_from_title(
    title: Column, titles: Mapping[str, Sequence[str]], otherwise: str | None
) -> Column:
    """Map a title to a gender by exact match against ``titles``, defaulting to ``otherwise``."""
    matches = (
        when(title.isin(*gender_titles), gender)
        for gender, gender_titles in titles.items()
    )
    return coalesce(*matches, lit(otherwise))


def strict_full_name(first: Column, last: Column) -> Column:
    """Return the trimmed full name, or null if either part is null."""
    return trim(concat(first, lit(" "), last))


def lenient_full_name(first: Column, last: Column) -> Column:
    """Return the full name, treating null parts as empty. The separating space is always kept."""
    return concat_ws("", first, lit(" "), last)


def folded(text: Column) -> Column:
    """Trim ``text`` and lowercase its ASCII letters. Non-ASCII characters are unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")
