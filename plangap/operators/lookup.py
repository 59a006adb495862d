"""Join line-level data with skewed keys to a lookup table of any size.

Most jobs aggregate before joining. The rest use `skew_aware_join`, which prevents a hot key from
overloading one task without relying on adaptive query execution (AQE) thresholds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20

# In-memory size of a row header and of each field, excluding string data.
_WORD_BYTES = 8
_ENTRY_BYTES = 128

# A key is hot if it accounts for more than 1/N of the rows, and is then salted into N buckets.
_SALT_BUCKETS = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame's estimated in-memory size is small enough to broadcast.

    Row count and file size are unreliable proxies, because strings can be long and compress well.
    Supports scalar columns and maps whose entries consist of a few numbers.
    """
    string_sizes = (
        f"zeroifnull(octet_length({name}))"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    map_cols = (name for name, dtype in df.dtypes if dtype.startswith("map"))
    map_sizes = (f"{_ENTRY_BYTES} * greatest(size({name}), 0)" for name in map_cols)
    row_bytes = " + ".join(
        [f"{_WORD_BYTES * (len(df.columns) + 1)}L", *string_sizes, *map_sizes]
    )
    return (
        df.selectExpr(f"zeroifnull(sum({row_bytes}))").first()[0] <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough. Use for joins without key skew."""
    return F.broadcast(df) if fits_broadcast(df) else df


def skew_aware_join(
    lines: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    line_id: str,
    how: str = "inner",
    *,
    origin: DataFrame | None = None,
    is_small: bool | None = None,
) -> DataFrame:
    """Join `lines` to a lookup table that is unique on `key` (integer or string columns).

    The lookup table is broadcast if it is small enough. Otherwise, lines with hot keys are salted
    by `line_id`, and only the lookup rows for those keys are replicated for every salt value.
    Pass `origin` to detect hot keys from it, if that is cheaper than computing `lines` twice.
    Pass `is_small` to reuse a `fits_broadcast` result for a table at least as large.
    """
    if fits_broadcast(lookup_df) if is_small is None else is_small:
        return lines.join(F.broadcast(lookup_df), list(key), how)
    is_hot = hot_key_condition(lines if origin is None else origin, key)
    salt = F.expr(f"if({is_hot}, pmod(hash({line_id}), {_SALT_BUCKETS}), 0)")
    all_salts = F.expr(f"explode(sequence(0, if({is_hot}, {_SALT_BUCKETS - 1}, 0)))")
    salted = lines.withColumn("_salt", salt)
    replicated = lookup_df.withColumn("_salt", all_salts)
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def hot_key_condition(lines: DataFrame, key: Sequence[str]) -> str:
    """Return a SQL predicate matching up to 256 hot keys, or "false" if there are none."""
    # Cast to bigint: the join sides may use different integer widths, which hash differently.
    dtypes = dict(lines.dtypes)
    key_exprs = (
        name if dtypes[name] == "string" else f"bigint({name})" for name in key
    )
    key_hash = f"xxhash64({', '.join(key_exprs)})"
    n_lines, top_hashes = lines.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {_SALT_BUCKETS})"
    ).first()
    hot_hashes = [
        f"{value}L" for value, count in top_hashes if count * _SALT_BUCKETS > n_lines
    ]
    return f"{key_hash} IN ({', '.join(hot_hashes)})" if hot_hashes else "false"
