"""Joins that handle skewed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from operator import eq
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillstream.session import broadcast_threshold_bytes, parallelism
from tillstream.workspace import materialize_with_size

_STREAM_SALT_BUCKETS = 64


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that is usually, but not always, small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize ``df`` and compare its size with the session's broadcast threshold."""
        materialized, size_bytes = materialize_with_size(df)
        return cls(
            materialized, size_bytes <= broadcast_threshold_bytes(df.sparkSession)
        )

    def select(self, **columns: str) -> Self:
        """Select and rename columns, given as ``new_name="old_name"``."""
        return replace(self, rows=self.rows.select(*columns.values()).toDF(*columns))

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join to a large table or stream, by broadcast if small, else by :func:`salted_join`."""
        if self.is_small:
            return df.join(broadcast(self.rows), list(keys), how)
        return salted_join(df, self.rows, keys, spread, how)

    def prune(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` with a null-safe semi join on all columns of this table."""
        if self.is_small:
            return join_null_safe(
                df, broadcast(self.rows), self.rows.columns, "left_semi"
            )
        join_key = struct(*self.rows.columns).alias("_key")
        keyed = df.select("*", join_key)
        lookup_keys = self.rows.select(join_key)
        return salted_join(keyed, lookup_keys, ["_key"], df.columns, "left_semi").drop(
            "_key"
        )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a single-use :class:`Lookup`."""
    return Lookup.of(lookup).join_to(df, keys, spread, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
    conditions: Sequence[Column] = (),
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Run an inner, left or semi join, salting each hot key of ``left`` across several tasks.

    The salt is a hash of the ``spread`` columns, so it is deterministic across task retries. Rows
    of ``right`` are replicated only for hot keys. A stream cannot be counted in advance, so all of
    its keys are salted.
    """
    hot_keys = None if left.isStreaming else _find_hot_keys(left, keys, rows_per_task)
    left, right = _salt(left, right, hot_keys, spread, "_salt")
    return _join(left, right, [*keys, "_salt"], eq, how, conditions).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: Sequence[str],
    right_id: Sequence[str],
    conditions: Sequence[Column] = (),
    rows_per_task: int = 2_000,
) -> DataFrame:
    """Run a left join on keys that may be skewed on either or both sides.

    Hot keys are salted in two dimensions, so each left salt bucket joins each right salt bucket.
    """
    right_hot_keys = _find_hot_keys(right, keys, rows_per_task)
    if right_hot_keys is None:
        return salted_join(
            left, right, keys, left_id, "left", conditions, rows_per_task
        )

    salted_left, salted_right = _salt(
        left, right, _find_hot_keys(left, keys, rows_per_task), left_id, "_across"
    )
    salted_right, salted_left = _salt(
        salted_right, salted_left, right_hot_keys, right_id, "_down"
    )
    salt_cols = ["_across", "_down"]
    matched = _join(
        salted_left, salted_right, [*keys, *salt_cols], eq, "inner", conditions
    ).drop(*salt_cols)

    # A row is unmatched only if no salt bucket matched it, which takes a separate anti join.
    unmatched = left.join(
        matched.select(*left_id).distinct(), list(left_id), "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> Lookup | None:
    """Return keys that need multiple tasks and their bucket counts (``_parts``), or ``None``."""
    num_buckets = least(
        ceil(count("*") / rows_per_task), lit(4 * parallelism(df.sparkSession))
    )
    hot_keys = Lookup.of(
        df.groupBy(*keys).agg(num_buckets.alias("_parts")).where(col("_parts") > 1)
    )
    return None if hot_keys.rows.isEmpty() else hot_keys


def _salt(
    left: DataFrame,
    right: DataFrame,
    hot_keys: Lookup | None,
    spread: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each left row a salt bucket and replicate right rows across their key's buckets."""
    if hot_keys is None:
        num_buckets = lit(_STREAM_SALT_BUCKETS if left.isStreaming else 1)
    else:
        keys = hot_keys.rows.columns[:-1]
        counts = broadcast(hot_keys.rows) if hot_keys.is_small else hot_keys.rows
        left, right = (side.join(counts, keys, "left") for side in (left, right))
        num_buckets = coalesce("_parts", lit(1))
    return (
        left.withColumn(salt_col, pmod(xxhash64(*spread), num_buckets)).drop("_parts"),
        right.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1))).drop(
            "_parts"
        ),
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    return _join(left, right, keys, equal_null, how)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys_df``."""
    return Lookup.of(keys_df.distinct()).prune(df)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    are_equal: Callable[[Column, Column], Column],
    how: str,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [are_equal(col(key), col(alias)) for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, *conditions], how
    )
    return joined.drop(*aliases.values())
