"""Text standardization expressions.

Three capitalizations appear in landing feeds and must not be confused:
``title_case`` (word starts after a space or a tab, what SQL ``INITCAP`` is
used for in the staging models), ``python_title`` (any non-letter starts a
word, as Python's ``str.title``) and ``capitalize`` (only the first character
of the value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Lower-case every letter except the first character of the value and
    any letter after a space or a tab, which are upper-cased.

    Spark's ``initcap`` only breaks words on spaces, so a space is slipped in
    after every tab, ``initcap`` runs, and the added spaces are taken out.
    """
    spaced = F.replace(_col(c), F.lit("\t"), F.lit("\t "))
    return F.replace(F.initcap(spaced), F.lit("\t "), F.lit("\t"))


def capitalize_after(c, boundary_regex: str) -> Column:
    """Upper-case the first character and every character that follows one
    matching ``boundary_regex``; lower-case the rest."""
    chars = F.split(_col(c), "")
    out = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | F.element_at(chars, i).rlike(boundary_regex), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(out, ""))


def python_title(c) -> Column:
    """Python's ``str.title``: a letter after any non-letter starts a word
    (``In-store`` becomes ``In-Store``)."""
    return capitalize_after(c, r"^\P{L}$")


def capitalize(c) -> Column:
    """First character upper-cased, the rest lower-cased."""
    col = _col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def strip(c) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included
    (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def digits_only(c) -> Column:
    """Every character that is not a digit removed; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def mail_domain(c) -> Column:
    """Lower-cased text between the first ``@`` and the next dot; NULL when
    the address is NULL or has no ``@``."""
    col = _col(c)
    return F.when(col.contains("@"),
                  F.lower(F.regexp_extract(col, r"^[^@]*@([^.]*)", 1)))
