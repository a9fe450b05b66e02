"""Text normalising for landed values.

Landed text may carry outer spaces or tabs and a family of null spellings.
A value becomes null when it is null or, exactly as landed, one of
``NULL_TOKENS``. Otherwise its outer whitespace (Unicode, tabs included) is
removed and the stripped value becomes null if it is one of
``STRIPPED_NULL_TOKENS``. Inner spaces, case and Unicode stay as landed, so a
blank-only value becomes the empty string and ``' NA '`` becomes ``'NA'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null spellings recognised on the value exactly as landed (the defaults of a
# common CSV reader).
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Null spellings recognised once outer whitespace is removed.
STRIPPED_NULL_TOKENS = ("nan", "None", "NaN")

# Unicode whitespace (the White_Space property): ASCII tab to carriage return, space, next line,
# no-break space, ogham space, the en quad to hair space range, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _bare(c: Column) -> Column:
    """True where a text begins and ends with a visible ASCII character, so that there is nothing to strip.

    Looking at the two ends costs a small part of what a trim does.
    """
    return (c >= "!") & (c < "\u007f") & F.substring(c, -1, 1).between("!", "~")


def strip_outer(c: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and Unicode spaces included.

    A character-set trim, not a regular expression, and only of texts that may need it.
    """
    return F.when(_bare(c), c).otherwise(F.trim(c, F.lit(WHITESPACE)))


def normalize_value(c: Column) -> Column:
    """Null tokens to null, then strip outer whitespace, then late null tokens to null."""
    stripped = F.trim(c, F.lit(WHITESPACE))
    return (
        F.when(c.isNull() | c.isin(*NULL_TOKENS), F.lit(None).cast("string"))
        .when(_bare(c), c)  # the late tokens are null tokens too, so none is left here
        .when(stripped.isin(*STRIPPED_NULL_TOKENS), F.lit(None).cast("string"))
        .otherwise(stripped)
    )
