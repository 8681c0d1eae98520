"""Projection, filtering and cleaning of flat columns.

All casts are ``try_cast`` style: a value that cannot be read becomes NULL
instead of failing the job under ANSI mode, and callers that must report such
values use :func:`uncastable` to find them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- projection

def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] | None = None,
) -> DataFrame:
    """Select ``keep`` (all if None), rename, then drop columns."""
    out = df.select(*keep) if keep is not None else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if drop:
        out = out.drop(*drop)
    return out


def derive_measures(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add computed measures such as amount = quantity x price."""
    return df.withColumns(dict(exprs))


# ------------------------------------------------------------------- filters

_OPS = {
    "=": lambda a, b: a == b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
}


def filter_compare(df: DataFrame, left: str | Column, op: str, right: Any) -> DataFrame:
    """Compare a column with a literal or another column (pass a Column)."""
    rhs = right if isinstance(right, Column) else F.lit(right)
    return df.filter(_OPS[op](col(left), rhs))


def filter_between(df: DataFrame, c: str | Column, lo: Any, hi: Any) -> DataFrame:
    """Inclusive range filter on numbers or dates."""
    return df.filter(col(c).between(F.lit(lo), F.lit(hi)))


def filter_in(df: DataFrame, c: str | Column, values: Iterable[Any], negate: bool = False) -> DataFrame:
    """IN / NOT IN. A NULL value passes neither, as in SQL."""
    cond = col(c).isin(list(values))
    return df.filter(~cond if negate else cond)


def filter_contains(df: DataFrame, c: str | Column, text: str) -> DataFrame:
    """Case-sensitive substring match."""
    return df.filter(col(c).contains(text))


# --------------------------------------------------------------------- casts

def cast_columns(df: DataFrame, types: Mapping[str, str | DataType]) -> DataFrame:
    """Cast columns with try_cast semantics: unreadable values become NULL."""
    return df.withColumns({c: col(c).try_cast(t) for c, t in types.items()})


def uncastable(c: str | Column, t: str | DataType) -> Column:
    """True where a non-null value cannot be cast to ``t``."""
    return col(c).isNotNull() & col(c).try_cast(t).isNull()


def quarantine_uncastable(df: DataFrame, types: Mapping[str, str | DataType]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (castable, uncastable) by the given target types."""
    bad = F.lit(False)
    for c, t in types.items():
        bad = bad | uncastable(c, t)
    flagged = df.withColumn("_bad", bad)
    return (
        flagged.filter(~F.col("_bad")).drop("_bad"),
        flagged.filter(F.col("_bad")).drop("_bad"),
    )


def sentinel_to_null(df: DataFrame, token: str = "\\N") -> DataFrame:
    """Turn the text ``token`` into NULL in every string column."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit(token)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def fill_nulls(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill NULLs from a constant, or from another column when given a Column."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)) for c, v in defaults.items()}
    )


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (all columns if None)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


# ------------------------------------------------------------------ recoding

def recode(c: str | Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Map whole values through ``mapping``; anything else becomes ``default``."""
    items = list(mapping.items())
    if not items:
        return F.lit(default)
    k0, v0 = items[0]
    expr = F.when(col(c) == F.lit(k0), F.lit(v0))
    for k, v in items[1:]:
        expr = expr.when(col(c) == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def bucket_by_threshold(c: str | Column, bounds: Sequence[Any], labels: Sequence[Any]) -> Column:
    """First inclusive upper bound wins; the last label takes the rest.

    ``labels`` has one more entry than ``bounds``.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have one more entry than bounds")
    expr = F.when(col(c) <= F.lit(bounds[0]), F.lit(labels[0]))
    for b, lab in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(col(c) <= F.lit(b), F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def label_ranges(c: str | Column, ranges: Sequence[tuple[Any, Any, Any]], default: Any = None) -> Column:
    """Label by closed ranges ``(lo, hi, label)``; the first match wins."""
    if not ranges:
        return F.lit(default)
    lo, hi, lab = ranges[0]
    expr = F.when(col(c).between(F.lit(lo), F.lit(hi)), F.lit(lab))
    for lo, hi, lab in ranges[1:]:
        expr = expr.when(col(c).between(F.lit(lo), F.lit(hi)), F.lit(lab))
    return expr.otherwise(F.lit(default))


# ------------------------------------------------------------ text and money

# Money text such as "$1,200,000[b]": bracketed footnote groups first, then
# the decoration characters dollar, comma, plus and white space.
MONEY_NOISE = r"\[[^\]]*\]|[$,+\s]"


def parse_money(c: str | Column, t: str = "decimal(18,2)") -> Column:
    """Strip footnotes and currency decoration, then read as a number."""
    return F.regexp_replace(col(c), MONEY_NOISE, "").try_cast(t)


def parse_numbers(df: DataFrame, cols: Sequence[str], t: str = "decimal(18,2)") -> DataFrame:
    return df.withColumns({c: parse_money(c, t) for c in cols})


# Title annotations: bracketed lower-case or numeric footnotes and the marks
# asterisk, double dagger, dagger, full stop and colon.
TITLE_NOISE = r"\[[a-z0-9]+\]|[*‡†.:]"


def strip_annotations(c: str | Column) -> Column:
    """Remove footnote groups and marks; other text, trailing spaces too, stays."""
    return F.regexp_replace(col(c), TITLE_NOISE, "")


def parse_prefixed_id(c: str | Column, prefix: str = "tt", t: str = "bigint") -> Column:
    """Drop one leading ``prefix`` and read the rest as an integer.

    Values that are not the prefix followed by digits give NULL.
    """
    return F.when(
        col(c).rlike("^" + prefix + r"[0-9]+$"),
        F.regexp_extract(col(c), "^" + prefix + r"([0-9]+)$", 1).try_cast(t),
    )


def split_part(c: str | Column, sep_regex: str, index: int) -> Column:
    """The ``index``-th (0-based) part of a split; missing parts are NULL."""
    return F.try_element_at(F.split(col(c), sep_regex), F.lit(index + 1))


def split_columns(df: DataFrame, c: str, sep_regex: str, names: Sequence[str]) -> DataFrame:
    """Split one column into several; missing parts are NULL."""
    return df.withColumns({n: split_part(c, sep_regex, i) for i, n in enumerate(names)})


def normalize_text(c: str | Column, case: str | None = None, trim: bool = False) -> Column:
    """Upper-case, lower-case and/or trim."""
    out = col(c)
    if trim:
        out = F.trim(out)
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    return out


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that follows a non-letter; lower-case the rest.

    Splits before every letter that follows a non-letter, capitalises the
    first character of each piece and lower-cases the remainder, so
    "VALE-ALEGRE" gives "Vale-Alegre" and "D'OESTE" gives "D'Oeste".
    """
    pieces = F.split(col(c), r"(?<=\P{L})(?=\p{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def mask_sha1(c: str | Column) -> Column:
    """Hex SHA-1 of the UTF-8 bytes; NULL stays NULL. Unsalted: not anonymous."""
    return F.sha1(F.encode(col(c), "UTF-8"))


def mask_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: mask_sha1(c) for c in cols})


def format_report(template: str, *cols: str | Column) -> Column:
    """One formatted text line per row (``printf`` style template)."""
    return F.format_string(template, *[col(c) for c in cols])


def decimal_text(c: str | Column, null_text: str = "null") -> Column:
    """Plain decimal text without exponent or thousands separator."""
    return F.coalesce(col(c).cast("string"), F.lit(null_text))


# --------------------------------------------------------------------- dates

def parse_dates(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; unreadable or impossible dates give NULL."""
    return F.try_to_date(col(c), fmt)


def repair_compact_date(c: str | Column) -> Column:
    """Read ``yyyyMMdd`` or ``yyyy-MM-dd`` text as a date; anything else is NULL."""
    return (
        F.when(col(c).rlike(r"^\d{8}$"), F.try_to_date(col(c), "yyyyMMdd"))
        .when(col(c).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col(c), "yyyy-MM-dd"))
    )


def add_calendar_columns(df: DataFrame, c: str, prefix: str = "") -> DataFrame:
    """Year, month, day, semester (months 1-6 give 1) and decade of a date."""
    d = F.col(c)
    return df.withColumns(
        {
            f"{prefix}year": F.year(d),
            f"{prefix}month": F.month(d),
            f"{prefix}day": F.dayofmonth(d),
            f"{prefix}semester": F.when(F.month(d) <= 6, F.lit(1)).when(F.month(d) > 6, F.lit(2)),
            f"{prefix}decade": (F.floor(F.year(d) / 10) * 10).cast("int"),
        }
    )


# ------------------------------------------------------------------ rounding

def round_half_up(c: str | Column, scale: int) -> Column:
    """Round a decimal half away from zero (Spark's decimal rounding)."""
    return F.round(col(c), scale)


def round_measures(df: DataFrame, scales: Mapping[str, int]) -> DataFrame:
    """Round decimal measures half up to the given number of places."""
    return df.withColumns({c: F.round(F.col(c), s) for c, s in scales.items()})


def exact_mean(sum_col: Column, count_col: Column, scale: int) -> Column:
    """Mean = sum / count rounded half up to ``scale`` places, exactly.

    Works in integers of the smallest unit so that no intermediate rounding
    can move the result across a half: q, r = divmod(|sum| * 10^scale, n),
    result = sign(sum) * (q + (2r >= n)) / 10^scale. NULL for an empty group.
    Exact for sums with at most six decimal places (money, one-decimal
    grosses and integer counts all qualify).
    """
    units = F.abs(sum_col).cast("decimal(38,6)") * F.lit(10 ** scale).cast("decimal(20,0)")
    n = count_col.cast("decimal(38,0)")
    q0 = F.floor(units / n).cast("decimal(38,0)")
    r0 = units - q0 * n
    # decimal division keeps six places, so q0 can overshoot by one
    q = F.when(r0 < 0, q0 - 1).otherwise(q0)
    r = F.when(r0 < 0, r0 + n).otherwise(r0)
    rounded = q + F.when(r * 2 >= n, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(sum_col < 0, -rounded).otherwise(rounded)
    return F.when(count_col > 0, (signed / F.lit(10 ** scale)).cast(f"decimal(38,{scale})"))
