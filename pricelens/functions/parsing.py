"""Column expressions that decode raw sale text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  ANSI mode is assumed on: nothing here raises on junk text,
because every cast is guarded by a pattern or uses a ``try_`` form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.config import DATE_FORMATS

# A plain decimal number: optional sign, digits with an optional fraction,
# or a bare fraction.  No exponent, no grouping, no currency.  White space
# around it is left to the cast, which is faster than trimming the text first.
DECIMAL_PATTERN = r"^[ \t-\r]*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)[ \t-\r]*+$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Space, tab, newline, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_all(c) -> Column:
    """Strip leading and trailing white space of any kind (tabs included)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def parse_decimal(c) -> Column:
    """The text as a double when it is a plain decimal between white space, else null."""
    return F.when(col(c).rlike(DECIMAL_PATTERN), col(c).try_cast("double"))


def parse_integer(c) -> Column:
    """The trimmed text as a bigint when it is a plain integer, else null."""
    t = trim_all(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def decode_label(c, labels: dict[str, float]) -> Column:
    """A number if the trimmed text is one, else its case-insensitive label."""
    t = trim_all(c)
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(parse_decimal(t), F.try_element_at(mapping, F.upper(t)))


def is_label_invalid(c, labels: dict[str, float]) -> Column:
    """Present but neither a number nor a known label."""
    return col(c).isNotNull() & decode_label(c, labels).isNull()


def extract_grade(c) -> Column:
    """The grade number, else the first run of ASCII digits, else null."""
    t = trim_all(c)
    digits = F.regexp_extract(t, r"([0-9]+)", 1)
    return F.coalesce(parse_decimal(t), F.when(digits != "", digits.try_cast("double")))


def parse_sale_date(c, formats=DATE_FORMATS) -> Column:
    """The first encoding in ``formats`` that parses the trimmed text.

    A compact timestamp (``yyyyMMdd'T'HHmmss``) is read by its date part
    only, so its time digits never make a valid date null.
    """
    t = trim_all(c)
    parsed = []
    for fmt in formats:
        if fmt == "yyyyMMdd'T'HHmmss":
            day = F.regexp_extract(t, r"^([0-9]{8})T[0-9]{6}$", 1)
            parsed.append(F.when(day != "", F.try_to_date(day, "yyyyMMdd")))
        else:
            # A text that fails to parse costs far more than one that does, so other encodings are told by their separator.
            separator = next((x for x in fmt if not x.isalpha()), None)
            day = F.try_to_date(t, fmt)
            parsed.append(day if separator is None else F.when(t.contains(separator), day))
    return F.coalesce(*parsed)
