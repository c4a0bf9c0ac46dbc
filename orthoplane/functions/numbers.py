"""Parsing decimal numerals from text fields and printing doubles as text.

Everything here is a built-in Spark expression, evaluated in the JVM.

Parsing rule shared by every text reader: drop one final carriage return, split on every
comma keeping empty fields, trim characters up to U+0020 from each needed field, and
accept the field only when it is a decimal numeral (optional sign, digits with an
optional point and at least one digit, optional exponent) that denotes a finite double.

Two print forms are offered, both built on the shortest digit string that reads back as
the same double:

* ``java_double_text`` - Java's double text: plain with at least one decimal when
  ``0.001 <= |v| < 10^7`` (``1.0``, ``12.5``), otherwise ``1.0E7`` / ``1.25E-5``.
* ``plain_decimal_text`` - plain decimal, never an exponent, no trailing zeros and no
  trailing point (``10``, ``2.5``, ``-0.125``), as used in WKT output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits with an optional point (at least one digit),
# optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters up to and including U+0020 count as white space when trimming a field.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def drop_final_cr(line: Column | str) -> Column:
    """The line without one final carriage return, if it has one."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.endswith("\r"), F.call_function("substring", line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column | str) -> Column:
    """All comma-separated fields of the line, empty ones kept, after dropping a final CR."""
    return F.split(drop_final_cr(line), ",", -1)


def trim_control(field: Column) -> Column:
    return F.regexp_replace(field, _EDGE_CONTROL, "")


def parse_numeral(field: Column) -> Column:
    """The nearest double to a decimal-numeral field, or null if the field is not one or
    does not denote a finite double."""
    t = trim_control(field)
    v = F.when(t.rlike(NUMERAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def _shortest_scientific_expr(src: str) -> Column:
    """``d.ddde+XX`` text of ``|src|`` with the fewest digits that read back as the same
    double: the first of the 17 precisions whose text round-trips.

    One higher-order expression per value keeps the generated code small however many
    numbers a row prints.
    """
    a = f"abs(`{src}`)"
    return F.expr(
        f"filter(transform(sequence(0, 16), n -> format_string(concat('%.', n, 'e'), {a})), "
        f"s -> try_cast(s AS DOUBLE) = {a})[0]"
    )


def _with_digits(df: DataFrame, src: str, tag: str) -> DataFrame:
    """Add ``_d_<tag>`` (significant digits without trailing zeros), ``_e_<tag>``
    (decimal exponent) and ``_n_<tag>`` (is negative) for the double column ``src``.

    Each step is its own projection so that the shortest-digits search is evaluated once
    per value and the generated code stays small.
    """
    a = F.abs(F.col(src))
    sci = f"_s_{tag}"
    df = df.withColumn(sci, _shortest_scientific_expr(src))
    lead = F.regexp_extract(F.col(sci), r"^([0-9])", 1)
    frac = F.regexp_extract(F.col(sci), r"^[0-9]\.?([0-9]*)e", 1)
    exp = F.regexp_extract(F.col(sci), r"e([+-][0-9]+)$", 1).cast("int")
    is_zero = a == F.lit(0.0)
    return df.withColumns(
        {
            f"_d_{tag}": F.when(is_zero, F.lit("0")).otherwise(F.regexp_replace(F.concat(lead, frac), "0+$", "")),
            f"_e_{tag}": F.when(is_zero, F.lit(0)).otherwise(exp),
            # atan2(0, v) is pi exactly when v is negative or negative zero.
            f"_n_{tag}": F.atan2(F.lit(0.0), F.col(src)) > F.lit(0.0),
        }
    ).drop(sci)


def _plain(digits: Column, exp: Column, keep_point_zero: bool) -> Column:
    n = F.length(digits)
    int_only = F.concat(digits, F.call_function("repeat", F.lit("0"), exp - n + 1))
    if keep_point_zero:
        int_only = F.concat(int_only, F.lit(".0"))
    split = F.concat(
        F.call_function("substring", digits, F.lit(1), exp + 1),
        F.lit("."),
        F.call_function("substring", digits, exp + 2, n),
    )
    small = F.concat(F.lit("0."), F.call_function("repeat", F.lit("0"), -exp - 1), digits)
    return F.when(exp >= n - 1, int_only).when(exp >= 0, split).otherwise(small)


def _java_text(src: str, tag: str) -> Column:
    digits, exp, negative = F.col(f"_d_{tag}"), F.col(f"_e_{tag}"), F.col(f"_n_{tag}")
    a = F.abs(F.col(src))
    plain = _plain(digits, exp, keep_point_zero=True)
    rest = F.when(F.length(digits) > 1, F.call_function("substring", digits, F.lit(2), F.length(digits))).otherwise(
        F.lit("0")
    )
    sci = F.concat(F.call_function("substring", digits, F.lit(1), F.lit(1)), F.lit("."), rest, F.lit("E"), exp.cast("string"))
    body = F.when(a == F.lit(0.0), F.lit("0.0")).when((a >= F.lit(1e-3)) & (a < F.lit(1e7)), plain).otherwise(sci)
    text = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)
    return F.when(F.col(src).isNotNull(), text)


def _plain_text(src: str, tag: str) -> Column:
    digits, exp, negative = F.col(f"_d_{tag}"), F.col(f"_e_{tag}"), F.col(f"_n_{tag}")
    text = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), _plain(digits, exp, keep_point_zero=False))
    return F.when(F.col(src).isNotNull(), text)


def with_number_text(df: DataFrame, columns: dict[str, str], style: str = "java") -> DataFrame:
    """Add text columns for double columns: ``{"x_text": "x", ...}``.

    ``style='java'`` gives Java's double text (``1.0``, ``12.5``, ``1.0E7``);
    ``style='plain'`` gives plain decimals (``10``, ``2.5``, ``-0.125``). Null stays null.
    """
    if style not in ("java", "plain"):
        raise ValueError("style must be 'java' or 'plain'")
    make = _java_text if style == "java" else _plain_text
    for i, (out, src) in enumerate(columns.items()):
        tag = f"{i}"
        df = _with_digits(df, src, tag)
        df = df.withColumn(out, make(src, tag)).drop(f"_d_{tag}", f"_e_{tag}", f"_n_{tag}")
    return df
