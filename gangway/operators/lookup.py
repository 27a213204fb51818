"""Join per-key statistics to a large table whose join keys may be heavily skewed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from gangway.functions.columns import as_column
from gangway.operators.frames import union_all
from gangway.runtime import (
    checkpoint_with_sums,
    coalesce_for_sketch,
    get_shuffle_partitions,
)

BROADCAST_BYTES_CONF_KEY = "spark.gangway.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
# Keys with at least this fraction of the rows are salted, so there are at most a thousand hot keys.
HOT_KEY_FRACTION = 0.001
# With too few salt buckets, several would hash to the same partition.
MIN_SALT_BUCKETS = 64


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a measured size and at most one row per join key. Null is a valid key.

    If ``needed`` is set, only rows matching that predicate are looked up. ``demand`` optionally names a column with the
    number of rows that will join to each key (null where unknown), which avoids scanning for hot keys.
    ``popularity`` optionally names a column that only approximates this, for streams, which cannot be scanned upfront.
    ``defaults`` maps columns to fallback values for unmatched rows. ``sums`` holds the totals computed by ``build``.
    """

    table: DataFrame
    on: tuple[str, ...]
    size_in_bytes: int
    needed: Column | None = None
    demand: str | None = None
    popularity: str | None = None
    defaults: Mapping[str, Column] = field(default_factory=dict)
    sums: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def build(
        cls,
        table: DataFrame,
        on: Sequence[str],
        sum_exprs: Mapping[str, Column] | None = None,
        **options: Any,
    ) -> "Lookup":
        """Materialize ``table``, measure its size and sum ``sum_exprs`` in one job. ``options`` set the other fields."""
        checkpointed_df, sums = checkpoint_with_sums(
            table, size=_estimate_row_bytes(table), **(sum_exprs or {})
        )
        return cls(checkpointed_df, tuple(on), sums["size"], sums=sums, **options)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self._fits_memory(parts=1)

    @property
    def shuffle_hint(self) -> str:
        """The non-broadcast join hint: shuffle hash if each partition fits in memory, otherwise sort-merge."""
        return (
            "shuffle_hash"
            if self._fits_memory(get_shuffle_partitions(self.table.sparkSession))
            else "merge"
        )

    def _fits_memory(self, parts: int) -> bool:
        max_bytes = self.table.sparkSession.conf.get(
            BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_in_bytes <= parts * int(max_bytes)

    def key_hash(self) -> Column:
        """Hash the join key consistently on both sides of the join, even if their column types differ."""
        return xxhash64(
            *(
                as_column(name).try_cast(self.table.schema[name].dataType)
                for name in self.on
            )
        )


def join_lookups(df: DataFrame, *lookups: Lookup, row_key: str) -> DataFrame:
    """Left-join each lookup's non-key columns to ``df`` without dropping or duplicating rows.

    Small lookups are broadcast. Larger ones use a salted join: rows with hot keys are distributed across all partitions
    by ``row_key``, and only those keys' lookup rows are replicated.
    """
    joined = df
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined = null_safe_left_join(
                joined, broadcast(lookup.table), lookup.on, lookup.needed
            )
        elif lookup.needed is None:
            joined = _salted_join(
                joined, lookup, _find_hot_key_hashes(df, lookup), row_key
            )
        else:
            # Rows that do not need the lookup bypass the shuffle.
            hot_hashes = _find_hot_key_hashes(df.filter(lookup.needed), lookup)
            enriched_df = _salted_join(
                joined.filter(lookup.needed), lookup, hot_hashes, row_key
            )
            joined = union_all(
                [enriched_df, joined.filter(~lookup.needed.eqNullSafe(True))]
            )
        for name, default in lookup.defaults.items():
            joined = joined.withColumn(name, coalesce(as_column(name), default))
    return joined


def null_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    predicate: Column | None = None,
) -> DataFrame:
    """Left-join using null-safe key equality, preserving the column order of ``left``."""
    aliases = {name: f"_key_{i}" for i, name in enumerate(on)}
    key_conditions = [
        as_column(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    conditions = key_conditions if predicate is None else [*key_conditions, predicate]
    return left.join(right.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize ``table`` and add a broadcast hint if its measured size is within the broadcast threshold."""
    lookup = Lookup.build(table, on=())
    return broadcast(lookup.table) if lookup.fits_broadcast else lookup.table


def _salted_join(
    df: DataFrame, lookup: Lookup, hot_hashes: Sequence[int], row_key: str
) -> DataFrame:
    if not hot_hashes:
        return null_safe_left_join(
            df, lookup.table.hint(lookup.shuffle_hint), lookup.on
        )
    num_salts = max(get_shuffle_partitions(df.sparkSession), MIN_SALT_BUCKETS)
    is_hot = expr(f"_hash IN ({', '.join(map(str, hot_hashes))})")
    row_salt = when(is_hot, pmod(F.hash(as_column(row_key)), lit(num_salts))).otherwise(
        0
    )
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_df = (
        df.withColumn("_hash", lookup.key_hash())
        .withColumn("_salt", row_salt)
        .drop("_hash")
    )
    replicated_df = (
        lookup.table.withColumn("_hash", lookup.key_hash())
        .withColumn("_salt", exploded_salts)
        .drop("_hash")
    )
    return null_safe_left_join(
        salted_df, replicated_df.hint(lookup.shuffle_hint), [*lookup.on, "_salt"]
    ).drop("_salt")


def _find_hot_key_hashes(df: DataFrame, lookup: Lookup) -> list[int]:
    """Return a superset of the hot key hashes in ``df``. A false positive costs only a few replicated rows."""
    key_hash = lookup.key_hash().alias("hash")
    if lookup.demand is None and not df.isStreaming:
        return (
            coalesce_for_sketch(df.select(key_hash))
            .freqItems(["hash"], HOT_KEY_FRACTION)
            .first()[0]
        )
    if (frequency_col := lookup.demand or lookup.popularity) is None:
        return []
    ranked_hashes = lookup.table.orderBy(
        as_column(frequency_col).desc_nulls_first()
    ).select(key_hash)
    return [row.hash for row in ranked_hashes.take(round(1 / HOT_KEY_FRACTION))]


def _estimate_row_bytes(table: DataFrame) -> Column:
    size = lit(8 * (len(table.columns) + 1)).cast("bigint")
    for column in table.schema:
        if not isinstance(column.dataType, NumericType):
            size += coalesce(
                octet_length(as_column(column.name).cast("string")), lit(0)
            )
    return size
