"""Text clean-up expressions for site names typed by hand."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII blanks, the next-line control, and every space separator
# (no-break space, em space, ideographic space, ...).
OUTER_SPACE = r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$"


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(c, OUTER_SPACE, "")


# Marks a word start for ``initcap``; inserted after every non-letter and removed afterwards.
_MARK = "\u0001 "


def title_case_letter_runs(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``initcap`` alone starts words only after spaces and gives ``Pimpri-chinchwad``. Here a
    marker ending in a space is put after every non-letter, so each run of letters starts a
    word for ``initcap``, and the markers are taken out again: ``pimpri-chinchwad`` becomes
    ``Pimpri-Chinchwad`` and ``sector 9a`` becomes ``Sector 9A``. Everything stays in
    generated code; no per-row lambdas.
    """
    marked = F.regexp_replace(c, r"(\P{L})", "$1" + _MARK)
    return F.replace(F.initcap(marked), F.lit(_MARK), F.lit(""))


def clean_site_name(c: Column) -> Column:
    """Strip outer white space, then title-case each run of letters; null stays null."""
    return title_case_letter_runs(strip_outer_space(c))
