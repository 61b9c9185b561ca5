"""Words of a text: maximal runs of characters other than ASCII white space.

Python's ``bytes.split()`` cuts at the same six characters, so operators that
run in Python and operators built from SQL functions see the same words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text.

    Cutting at one character is several times faster than at a character class.
    """
    text = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")
