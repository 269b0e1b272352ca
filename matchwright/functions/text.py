"""Column expressions for product text and prices.

All of these are Spark built-ins composed into one expression, so they run
inside whole-stage codegen on the executors with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number grammar after removing '$' and ',' and trimming spaces:
# optional sign, digits with an optional point and optional digits (or a point
# and digits), then an optional exponent.
PRICE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Tokens of the default hashing encoder: maximal runs of ASCII lower-case
# letters and digits in the lower-cased text.
TOKEN_PATTERN = "[a-z0-9]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_text(*fields: str | Column) -> Column:
    """Batch-script text: NULL to '', joined by one space, lower-cased, spaces trimmed.

    A NULL middle field leaves two spaces in the middle; ``trim`` removes only
    U+0020 from the ends, so tabs and inner runs of spaces survive.
    """
    joined = F.concat_ws(" ", *[F.coalesce(_col(f), F.lit("")) for f in fields])
    return F.trim(F.lower(joined))


def canonical_text_raw(*fields: str | Column) -> Column:
    """Refresh text: the present fields joined by one space, nothing else changed."""
    return F.concat_ws(" ", *[_col(f) for f in fields])


def parse_price(price: str | Column) -> Column:
    """Price text to a double: strip every '$' and ',', trim, parse; NULL if unreadable.

    The grammar guard keeps Spark's lenient cast from accepting forms such as
    ``12d``, ``NaN`` or ``Infinity``.
    """
    stripped = F.trim(F.regexp_replace(_col(price), "[$,]", ""))
    return F.when(stripped.rlike(PRICE_PATTERN), stripped.try_cast("double"))


def price_status(price: str | Column, value: str | Column) -> Column:
    """Quality status of one price text: null, blank, unparsable or parsed."""
    p = _col(price)
    return (
        F.when(p.isNull(), F.lit("null"))
        .when(F.trim(p) == "", F.lit("blank"))
        .when(_col(value).isNull(), F.lit("unparsable"))
        .otherwise(F.lit("parsed"))
    )


def pricing_status(left_price: str | Column, right_price: str | Column,
                   left_label: str = "LEFT", right_label: str = "RIGHT") -> Column:
    """Which shop charges more, from the raw price texts.

    'INSUFFICIENT DATA' if either raw text is NULL; '<left>_OVERPRICED' or
    '<right>_OVERPRICED' when the parsed values differ; otherwise NULL, which
    covers equal prices and unreadable text alike.
    """
    lp, rp = _col(left_price), _col(right_price)
    lv, rv = parse_price(lp), parse_price(rp)
    return (
        F.when(lp.isNull() | rp.isNull(), F.lit("INSUFFICIENT DATA"))
        .when(lv > rv, F.lit(f"{left_label}_OVERPRICED"))
        .when(lv < rv, F.lit(f"{right_label}_OVERPRICED"))
    )


def normalized_key(text: str | Column) -> Column:
    """Grouping key for free-typed labels such as a brand: spaces trimmed, lower-cased."""
    return F.lower(F.trim(_col(text)))


def text_tokens(text: str | Column) -> Column:
    """Encoder tokens of a text, repeats kept, in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)
