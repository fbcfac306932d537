"""Text columns for reports: labels, word wrapping and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def text_or_null(c) -> Column:
    """Exported text as stored, except the missing-value marker ``NA``."""
    c = _col(c)
    return F.when(c != F.lit("NA"), c)


def short_label(name, borough) -> Column:
    """Shorten the first ``Central`` in a name to ``Cent.`` and add ``(borough)``.

    A NULL borough is shown as ``NA``.
    """
    shortened = F.regexp_replace(_col(name), r"(?s)^(.*?)Central", "$1Cent.")
    return F.concat(shortened, F.lit("\n("), F.coalesce(_col(borough), F.lit("NA")), F.lit(")"))


def wrap_words(text, width: int = 15) -> Column:
    """Greedy word wrap: words joined into lines of at most ``width`` characters.

    Words are split at runs of white space; leading and trailing space is
    dropped.  A word longer than ``width`` stands alone on its line.  Lines are
    separated by a newline.
    """
    words = F.split(F.trim(F.regexp_replace(_col(text), r"\s+", " ")), " ")
    words = F.filter(words, lambda w: w != F.lit(""))
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("line"))

    def step(acc, w):
        fits = F.length(acc["line"]) + F.lit(1) + F.length(w) <= F.lit(width)
        return F.when(acc["line"] == F.lit(""), F.struct(acc["done"].alias("done"), w.alias("line"))).when(
            fits, F.struct(acc["done"].alias("done"), F.concat(acc["line"], F.lit(" "), w).alias("line"))
        ).otherwise(
            F.struct(F.concat(acc["done"], acc["line"], F.lit("\n")).alias("done"), w.alias("line"))
        )

    wrapped = F.aggregate(words, start, step, lambda acc: F.concat(acc["done"], acc["line"]))
    return F.when(_col(text).isNotNull(), wrapped)


def dollar_text(amount, digits: int = 2) -> Column:
    """Money as report text: ``$1,234.50``, ``-$3.20``, ``$0.00``.

    The amount is rounded half away from zero to ``digits`` places before it
    is formatted, so the text never depends on other rows.
    """
    rounded = F.round(_col(amount).cast("double"), digits)
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(
        rounded.isNotNull(), F.concat(sign, F.lit("$"), F.format_number(F.abs(rounded), digits))
    )
