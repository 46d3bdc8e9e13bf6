"""Unicode-aware text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_OR_SEPARATOR = f"[{_CASED}]++|[^{_CASED}]++"
_CAPITALISED_WORDS = r"\A\p{Lu}\p{Ll}*+(?:[ '-]\p{Lu}\p{Ll}*+)*+\z"


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Trim and lowercase text for comparing emails and labels."""
    return F.lower(strip(text))


def match_key(text: Column | str) -> Column:
    """Normalise like :func:`fold`, but convert blank text to null so that it never matches."""
    return F.nullif(fold(text), F.lit(""))


def title_case(text: Column) -> Column:
    """Capitalise every word, including after ``'`` and ``-``, as in O'Brel-Vek."""
    tokens = F.regexp_extract_all(text, F.lit(_WORD_OR_SEPARATOR), 0)
    capitalised = F.array_join(F.transform(tokens, F.initcap), "")
    # Fast path: nearly all names are already title case, and checking is much cheaper than
    # rebuilding them.
    return F.when(text.rlike(_CAPITALISED_WORDS), text).otherwise(capitalised)


def truncate_label(text: Column | str, width: int) -> Column:
    """Truncate a chart label to ``width`` characters, appending an ellipsis if it was longer."""
    suffix = F.when(F.length(text) > width, "...").otherwise("")
    return F.concat(F.substring(text, 1, width), suffix)


def format_id_list(ids: Column) -> Column:
    """Format an array of ids as ``"1, 2, 3"``."""
    return F.array_join(ids.cast("array<string>"), ", ")
