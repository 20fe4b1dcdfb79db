"""Predicates over crash-table columns.

All tests on text are exact: case-sensitive, no trimming, binary order.  Each
predicate is a plain ``Column`` so Catalyst can push it into the Parquet scan
and keep it inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.schema import IGNORE_CODES

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_placeholder(c: ColumnOrName, codes: Iterable[str] = IGNORE_CODES) -> Column:
    """True where the value is one of the placeholder codes; NULL stays NULL."""
    return _col(c).isin(list(codes))


def known_value(c: ColumnOrName, codes: Iterable[str] = IGNORE_CODES) -> Column:
    """True where the value is neither NULL nor a placeholder code.

    ``~isin([])`` keeps NULL, so the NULL test is explicit rather than
    relying on three-valued logic.
    """
    codes = list(codes)
    cond = _col(c).isNotNull()
    return cond & ~_col(c).isin(codes) if codes else cond


# Integer text: optional sign and ASCII digits, with spaces around allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def is_integer_text(c: ColumnOrName) -> Column:
    """True where the text is an integer: optional sign, digits, spaces around.

    Decimals such as ``1.5`` and letters are not integers; NULL is not either.
    A regular expression is used rather than ``try_cast``: on text that
    mostly fails to parse (plate states) a failing cast is an order of
    magnitude slower than the match.
    """
    return F.coalesce(_col(c).rlike(INTEGER_TEXT), F.lit(False))


def licensed_class(c: ColumnOrName = "DRVR_LIC_CLS_ID") -> Column:
    """Licence class present and not ``UNLICENSED`` (the analyses' "licensed")."""
    return _col(c).isNotNull() & (_col(c) != F.lit("UNLICENSED"))


# Licence classes that do not name a real class: missing, unknown, unlicensed.
NOT_A_CLASS: tuple[str, ...] = ("NA", "UNKNOWN", "UNLICENSED")


def strictly_licensed_class(c: ColumnOrName = "DRVR_LIC_CLS_ID") -> Column:
    """Licence class present and a real class, not unlicensed nor unknown."""
    return known_value(c, NOT_A_CLASS)


# Licence types that count as holding a licence in the speeding analysis.
LICENCE_TYPES: tuple[str, ...] = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")


def licence_type_in(c: ColumnOrName = "DRVR_LIC_TYPE_ID", types: Iterable[str] = LICENCE_TYPES) -> Column:
    return _col(c).isin(list(types))


def damage_above(
    c: ColumnOrName,
    threshold: str = "DAMAGED 4",
    excluded: Iterable[str] = (*IGNORE_CODES, "NO DAMAGE"),
) -> Column:
    """Damage-scale text sorting after ``threshold`` in binary text order.

    The scale is compared as text, so ``INVALID VALUE`` passes unless it is
    excluded, and ``DAMAGED 10`` would not pass.  NULL never qualifies.
    """
    return (_col(c) > F.lit(threshold)) & known_value(c, excluded)
