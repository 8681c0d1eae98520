"""Arrays, maps and JSON: built-in higher-order functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def explode_keep_empty(df: DataFrame, c: str, alias: str | None = None) -> DataFrame:
    """One row per element; an empty or NULL array gives one NULL row."""
    others = [x for x in df.columns if x != c]
    return df.select(*others, F.explode_outer(c).alias(alias or c))


def zip_to_shorter(*cols: str | Column) -> Column:
    """Pair parallel arrays by position, stopping at the shorter one.

    ``arrays_zip`` pads the shorter array with NULLs; slicing to the least
    size keeps only real pairs. A NULL or empty array gives an empty result.
    """
    arrs = [_c(c) for c in cols]
    n = F.least(*[F.coalesce(F.size(a), F.lit(0)) for a in arrs])
    n = F.greatest(n, F.lit(0))
    zipped = F.arrays_zip(*[F.coalesce(a, F.array()) for a in arrs])
    return F.slice(zipped, 1, n)


def explode_zipped(df: DataFrame, cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per position of parallel arrays, up to the shorter array."""
    others = [x for x in df.columns if x not in cols]
    z = zip_to_shorter(*cols)
    renamed = F.transform(
        z, lambda e: F.struct(*[e.getField(str(i)).alias(n) for i, n in enumerate(names)])
    )
    return df.select(*others, F.explode(renamed).alias("_z")).select(
        *others, *[F.col("_z").getField(n).alias(n) for n in names]
    )


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Split a delimited string; items trimmed, empty items dropped, order kept."""
    parts = F.transform(F.split(_c(c), sep), lambda x: F.trim(x))
    return F.when(_c(c).isNotNull(), F.filter(parts, lambda x: x != F.lit("")))


def explode_delimited(df: DataFrame, c: str, sep: str = ",", alias: str | None = None) -> DataFrame:
    """One trimmed row per item of a delimited string."""
    others = [x for x in df.columns if x != c]
    return df.select(*others, F.explode_outer(split_list(c, sep)).alias(alias or c))


def filter_nested(c: str | Column, field: str, allowed: Sequence) -> Column:
    """Keep only the struct elements whose ``field`` is in ``allowed``."""
    vals = F.array(*[F.lit(v) for v in allowed])
    return F.filter(_c(c), lambda e: F.array_contains(vals, e.getField(field)))


def has_nested(c: str | Column, field: str, allowed: Sequence) -> Column:
    """True when at least one element's ``field`` is in ``allowed``."""
    vals = F.array(*[F.lit(v) for v in allowed])
    return F.coalesce(F.exists(_c(c), lambda e: F.array_contains(vals, e.getField(field))), F.lit(False))


def transform_arrays(c: str | Column, where: Callable[[Column], Column], fn: Callable[[Column], Column]) -> Column:
    """Filter the elements, then map them."""
    return F.transform(F.filter(_c(c), where), fn)


def order_arrays(c: str | Column, ascending: bool = True, distinct: bool = False) -> Column:
    """Sort (optionally after removing duplicates) in either direction."""
    a = F.array_distinct(_c(c)) if distinct else _c(c)
    return F.sort_array(a, asc=ascending)


def split_arrays(c: str | Column, parts: int = 3) -> Column:
    """``parts`` consecutive slices of size // parts elements; the remainder is dropped."""
    size = F.coalesce(F.size(_c(c)), F.lit(0))
    n = F.floor(size / parts).cast("int")
    return F.array(*[F.slice(_c(c), F.lit(i) * n + 1, n) for i in range(parts)])


def best_k(c: str | Column, k: int = 3) -> Column:
    """The ``k`` largest elements, largest first."""
    return F.slice(F.sort_array(_c(c), asc=False), 1, k)


def best_k_mean(c: str | Column, k: int = 3, scale: int = 2) -> Column:
    """Mean of the ``k`` largest elements, rounded half up exactly; NULL if empty."""
    from lagoon.functions.cleaning import exact_mean

    top = best_k(c, k)
    return exact_mean(array_sum(top), F.size(top), scale)


def array_sum(c: str | Column, zero: Column | None = None) -> Column:
    z = zero if zero is not None else F.lit(0).cast("bigint")
    return F.aggregate(_c(c), z, lambda acc, x: acc + x)


def sum_delimited(c: str | Column, sep: str = ",") -> Column:
    """Sum of the integers in a delimited string."""
    items = F.transform(F.split(_c(c), sep), lambda x: F.trim(x).try_cast("bigint"))
    return F.aggregate(F.filter(items, lambda x: x.isNotNull()), F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def distinct_map_values(c: str | Column) -> Column:
    """The sorted distinct values of a map."""
    return F.sort_array(F.array_distinct(F.map_values(_c(c))))


def flatten_json(c: str | Column, schema: DataType | str, fields: Sequence[str]) -> list[Column]:
    """Parse JSON text and lift nested fields (dotted paths); missing parents give NULL."""
    parsed = F.from_json(_c(c), schema)
    out = []
    for f in fields:
        node = parsed
        for part in f.split("."):
            node = node.getField(part)
        out.append(node.alias(f.replace(".", "_")))
    return out


# ------------------------------------------------------------ JSON values

# Spark also reads single-quoted texts and NaN, which JSON does not have
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_array(text: Column) -> Column:
    """The elements of a JSON array as JSON text each; NULL unless the text is one valid array.

    Elements are not read further, so one of an unexpected kind spoils no
    other. Text elements come without their quotes.
    """
    # put in brackets, one array is a list of one value; a second array or trailing text makes it longer or invalid
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<array<string>>", _STRICT_JSON)
    return F.when(F.size(values) == 1, values[0])


def is_json_object(text: Column) -> Column:
    """Whether the text is one valid JSON object; false for NULL."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT_JSON)
    return F.coalesce(text.rlike(r"^\s*\{") & (F.size(values) == 1), F.lit(False))
