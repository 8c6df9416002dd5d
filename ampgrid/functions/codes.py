"""Production-type code handling."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ampgrid.codes import PRODUCTION_TYPE_NAMES, RENEWABLE_CODES



def _names() -> Column:
    """Literal lookup map (built per call: columns need an active session)."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(PRODUCTION_TYPE_NAMES.items())])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around production-type codes: space, tab, line feed,
# carriage return, vertical tab and form feed.
CODE_WHITESPACE = " \t\n\r\x0b\x0c"


def trim_code(code) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks); keep case."""
    return F.trim(_col(code), F.lit(CODE_WHITESPACE))


def production_type_name(trimmed) -> Column:
    """Name of a trimmed code, or ``Unknown (<code>)`` for any other code."""
    c = _col(trimmed)
    return F.coalesce(F.try_element_at(_names(), c), F.concat(F.lit("Unknown ("), c, F.lit(")")))


def is_renewable(trimmed, codes=RENEWABLE_CODES) -> Column:
    """True exactly for the renewable codes (case-sensitive)."""
    return _col(trimmed).isin(list(codes))
