"""Scalar column expressions shared by the cleaning, validation and reporting jobs.

Every helper returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and is safe under ANSI mode (``try_`` casts only).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.split()/strip() see it: Unicode White_Space plus the
# four ASCII separator controls.
WS_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

SIGNED_DIGITS = r"^\s*[+-]?\d+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
SALE_TIME_SHAPE = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def null_sentinels(c: Column | str, tokens: Iterable[str] = ("NULL",)) -> Column:
    """Turn placeholder texts such as ``'NULL'`` or ``'?'`` into SQL NULL."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_missing(c: Column | str, tokens: Iterable[str] = ("NULL",)) -> Column:
    """TRUE when the value is SQL NULL or one of the placeholder texts."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def restrict_domain(c: Column | str, allowed: Iterable[str]) -> Column:
    """Keep a value only when it is in ``allowed``; anything else becomes NULL."""
    c = _col(c)
    return F.when(c.isin(*allowed), c)


def read_long(c: Column | str) -> Column:
    """Read a 64-bit integer from text of optional spaces, sign and digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), F.trim(c).try_cast("bigint"))


def read_int(c: Column | str) -> Column:
    """Read a 32-bit integer from signed-digit text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), F.trim(c).try_cast("int"))


def read_amount(c: Column | str) -> Column:
    """Read an amount from plain decimal-number text (``12``, ``-3.5``, ``.50``), else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def extract_offset(c: Column | str) -> Column:
    """The first run of digits as an integer day offset; NULL when there is none."""
    return F.regexp_extract(_col(c), r"(\d+)", 1).try_cast("int")


def first_present(df: DataFrame, names: Iterable[str]) -> Column:
    """First non-NULL of the alias columns that exist in ``df`` (NULL when none exists)."""
    present = [F.col(n) for n in names if n in df.columns]
    if not present:
        return F.lit(None)
    return present[0] if len(present) == 1 else F.coalesce(*present)


def standardize_codes(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map ``upper(trim(c))`` through ``mapping``; values not in it pass through untouched."""
    c = _col(c)
    key = F.upper(F.trim(c))
    expr = None
    for src, dst in mapping.items():
        expr = F.when(key == src, F.lit(dst)) if expr is None else expr.when(key == src, F.lit(dst))
    return c if expr is None else expr.otherwise(c)


def violated(predicate: Column) -> Column:
    """TRUE when a row does not pass ``predicate``; a NULL predicate counts as a failure."""
    return ~F.coalesce(predicate, F.lit(False))


def date_key(c: Column | str, fmt: str = "dd-MM-yyyy HH:mm", shape: str = SALE_TIME_SHAPE) -> Column:
    """Integer ``yyyyMMdd`` of a time read strictly in ``fmt``; NULL when unreadable."""
    c = _col(c)
    ts = F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(fmt)))
    return F.date_format(ts, "yyyyMMdd").cast("int")


def plain_number_text(c: Column | str) -> Column:
    """A floating-point number as plain decimal text, never in exponent form.

    Prints the shortest decimal form with at least one digit after the point
    (``-1500.0``, ``168.66``, ``98765430.0``); cast integer columns to text directly.
    """
    c = _col(c)
    as_dec = c.try_cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(as_dec, r"0+$", "")
    fixed = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.coalesce(fixed, c.cast("string"))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for decimals with b > 0, as decimal(38,0)."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def pct_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half up, exactly, for non-negative counts.

    Integer arithmetic on decimals, so there is no double rounding; NULL when the
    denominator is 0 or NULL.
    """
    scale = 10 ** places
    num = numerator.cast("decimal(38,0)") * F.lit(200 * scale).cast("decimal(38,0)")
    den = F.when(denominator > 0, denominator).cast("decimal(38,0)")
    q = _floor_div((num + den).cast("decimal(38,0)"), (den * 2).cast("decimal(38,0)"))
    return F.when(den > 0, (q / F.lit(scale)).cast("double"))


def ratio_half_up(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals, exactly (counts >= 0)."""
    scale = 10 ** places
    num = numerator.cast("decimal(38,0)") * F.lit(2 * scale).cast("decimal(38,0)")
    den = F.when(denominator > 0, denominator).cast("decimal(38,0)")
    q = _floor_div((num + den).cast("decimal(38,0)"), (den * 2).cast("decimal(38,0)"))
    return F.when(den > 0, (q / F.lit(scale)).cast("double"))


def round_avg_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half up (away from zero) to ``places`` decimals, exactly.

    ``total`` should be an exact decimal sum (e.g. of ``decimal(38,6)`` values).
    NULL when ``count`` is 0 or NULL.
    """
    scale = 10 ** places
    n = F.when(count > 0, count).cast("decimal(38,0)")
    num = (F.abs(total) * F.lit(2 * scale).cast("decimal(38,0)") + n).cast("decimal(38,6)")
    q = _floor_div(num, (n * 2).cast("decimal(38,6)"))
    sign = F.when(total < 0, F.lit(-1)).otherwise(F.lit(1))
    return F.when(n > 0, (q / F.lit(scale)).cast("double") * sign)


def round_sum_half_up(total: Column, places: int = 2) -> Column:
    """An exact decimal sum rounded half up to ``places`` decimals, as a double."""
    return F.round(total, places).cast("double")


def repair_swapped(a: Column, b: Column, b_domain: Iterable[str]) -> tuple[Column, Column]:
    """Swap two fields when ``a`` holds a value of ``b``'s domain (fields filled in the wrong order)."""
    swapped = a.isin(*b_domain)
    return F.when(swapped, b).otherwise(a), F.when(swapped, a).otherwise(b)


def chain_dates(anchor: Column, offsets: Iterable[Column]) -> list[Column]:
    """Dates reached by adding each offset to the previous date; a NULL carries forward."""
    out, current = [], anchor
    for off in offsets:
        current = F.date_add(current, off)
        out.append(current)
    return out


def processing_days(logged_offset: Column, processed_offset: Column, literal: bool = False) -> Column:
    """Days from logging to processing: the processed offset.

    ``literal=True`` gives the older formula (processed offset minus twice the logged
    offset), which can be negative.
    """
    return processed_offset - 2 * logged_offset if literal else processed_offset


def flag_rules(rules: Mapping[str, Column]) -> list[Column]:
    """One 0/1 column per named predicate; a NULL predicate gives 0."""
    return [F.when(F.coalesce(pred, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).alias(name)
            for name, pred in rules.items()]
