"""Small lookup tables turned into literal expressions.

Stop lists, lemma dictionaries and sentiment lexicons are tiny compared with
the reviews. When a resource's row count is within ``INLINE_LIMIT`` it is
fetched once and inlined into the plan as a literal set or map, so every
executor evaluates lookups locally with no join and no shuffle. Of a larger
resource, each row gets a map of just its own tokens by ``with_row_values``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE_LIMIT = 20_000


class ResourceTooLarge(ValueError):
    pass


def fetch_bounded(df: DataFrame, columns: list[str], limit: int = INLINE_LIMIT) -> list[tuple]:
    """Collect at most ``limit`` rows, or raise if the table is larger."""
    rows = df.select(*columns).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ResourceTooLarge(f"resource has more than {limit} rows")
    return [tuple(r) for r in rows]


def literal_set(df: DataFrame, column: str, limit: int = INLINE_LIMIT) -> list[str]:
    return sorted({r[0] for r in fetch_bounded(df, [column], limit) if r[0] is not None})


def literal_map(df: DataFrame, key: str, value: str, limit: int = INLINE_LIMIT) -> dict:
    out = {}
    for k, v in fetch_bounded(df, [key, value], limit):
        if k is not None and k not in out:
            out[k] = v
    return out


def with_row_values(df: DataFrame, tokens: Column, table: DataFrame, name: str,
                    key: str = "row_id") -> DataFrame:
    """Add ``name``: a map from the row's own ``tokens`` to their value in ``table`` (``token``, ``value``).

    It is null for rows without any such token. ``key`` must be unique.
    """
    words = df.select(key, F.explode(F.array_distinct(tokens)).alias("token"))
    found = words.join(table, "token").groupBy(key).agg(
        F.map_from_entries(F.collect_set(F.struct("token", "value"))).alias(name))
    return df.join(found, key, "left")


def map_literal(mapping: dict, value_type: str) -> Column:
    if not mapping:
        return F.create_map().cast(f"map<string,{value_type}>")
    keys = sorted(mapping)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]),
        F.array(*[F.lit(mapping[k]) for k in keys]).cast(f"array<{value_type}>"))


def in_set(col: Column, values: list[str]) -> Column:
    """Membership test; Spark plans long literal lists as a hash set."""
    if not values:
        return F.lit(False)
    return col.isin(values)


def lookup(col: Column, mapping: dict, value_type: str, default: Column | None = None) -> Column:
    """mapping[col] when present, else ``default`` (null when not given)."""
    if not mapping:
        return default if default is not None else F.lit(None).cast(value_type)
    hit = F.try_element_at(map_literal(mapping, value_type), col)
    found = F.when(in_set(col, list(mapping)), hit)
    return found if default is None else F.coalesce(found, default)
