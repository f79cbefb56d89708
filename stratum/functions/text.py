"""Text cleaning expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions._util import col

# A word starts after white space or after punctuation other than the apostrophe.
WORD_BREAK = r"(?<=[\s\p{Punct}&&[^']])"


def normalize_text(c, case: str | None = None) -> Column:
    """Trim, then optionally lower- or upper-case."""
    c = F.trim(col(c))
    if case == "lower":
        return F.lower(c)
    if case == "upper":
        return F.upper(c)
    return c


def trim_upper(c) -> Column:
    """Trim and upper-case."""
    return F.upper(F.trim(col(c)))


def title_case(c, word_break: str = WORD_BREAK) -> Column:
    """Trim, lower-case, then capitalise the first letter of every word.

    Unlike ``initcap``, a word also starts after punctuation such as ``-`` or
    ``(``, while an apostrophe continues the word: `` sci-FI (the) o'neil ``
    becomes ``Sci-Fi (The) O'neil``.
    """
    pieces = F.split(F.lower(F.trim(col(c))), word_break, -1)
    capped = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")


def replace_text(c, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` by ``new``."""
    return F.replace(col(c), F.lit(old), F.lit(new))


def split_list(c, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces and their order."""
    return F.split(col(c), re.escape(sep), -1)


def clean_email(c) -> Column:
    """Lower-cased, trimmed address when the raw value has an ``@`` followed later
    by a dot; otherwise null."""
    c = col(c)
    return F.when(c.like("%@%.%"), F.lower(F.trim(c)))


def recode(c, mapping: dict[str, str], lower_match: bool = False) -> Column:
    """Replace known spellings; any other value passes through unchanged."""
    c = col(c)
    probe = F.lower(c) if lower_match else c
    out = None
    for new in dict.fromkeys(mapping.values()):
        olds = [k for k, v in mapping.items() if v == new]
        cond = probe.isin(olds)
        out = F.when(cond, F.lit(new)) if out is None else out.when(cond, F.lit(new))
    return c if out is None else out.otherwise(c)


def null_tokens(c, tokens) -> Column:
    """Null when the raw value is one of ``tokens`` (exact match)."""
    c = col(c)
    return F.when(~c.isin(list(tokens)), c)
