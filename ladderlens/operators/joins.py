"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlens.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 64 << 20
SALTS = 8

_BYTES_PER_FIELD = 16


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    salts: int = SALTS,
) -> DataFrame:
    """Join ``rows`` to a smaller ``lookup``, salting the join key with a hash of ``spread_by``.

    The lookup is replicated once per salt. A few salts suffice at any scale, because adaptive query
    execution (AQE) splits any partitions that are still skewed. AQE cannot do that in a plain join
    with a lookup that was just grouped by the join key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: it would repeat unmatched lookup rows"
        )
    salted = rows if "_salt" in rows.columns else _with_salt(rows, spread_by, salts)
    # Use unpivot: the planner's broadcast size estimate counts unpivoted rows, not exploded ones.
    salt_cols = [F.lit(salt).alias(f"_salt_{salt}") for salt in range(salts)]
    replicated = lookup.unpivot(lookup.columns, salt_cols, "_label", "_salt").drop(
        "_label"
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def repartition_with_salt(
    rows: DataFrame, on: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Pre-partition rows for :func:`salted_join`. Once cached, they need no shuffle to join."""
    salted_key = [*on, "_salt"]
    return (
        _with_salt(rows, spread_by, SALTS)
        .repartition(*salted_key)
        .sortWithinPartitions(*salted_key)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Broadcast the lookup if its measured size allows, otherwise use :func:`salted_join`.

    Use this when ``rows`` is expensive to shuffle. The size check evaluates the lookup an extra
    time, so it should come from materialized or cached data.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, spread_by=spread_by)


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    n_bytes: int,
    spread_by: str | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join`, using ``n_bytes`` as a known upper bound on the lookup size.

    Omit ``spread_by`` for join keys that are expected to be unique. AQE still handles the
    occasional skewed key.
    """
    if n_bytes < broadcast_limit(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(on), how)
    if spread_by is None:
        return rows.join(lookup, list(on), how)
    return salted_join(rows, lookup, on, how, spread_by=spread_by)


class Lookup:
    """A materialized lookup table with size metrics collected on write, for joins to larger tables.

    ``nested_bytes`` is the per-row size of any array and map columns.
    """

    def __init__(self, rows: DataFrame, nested_bytes: Column | int = 0):
        total_bytes = F.zeroifnull(F.sum(estimate_row_bytes(rows) + nested_bytes))
        self.rows, metrics = materialize_with_metrics(
            rows, n_rows=F.count("*"), n_bytes=total_bytes
        )
        self.n_rows: int = metrics["n_rows"]
        self.n_bytes: int = metrics["n_bytes"]

    def join_to(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        return size_aware_join(
            rows, self.rows, on, how, n_bytes=self.n_bytes, spread_by=spread_by
        )

    def is_broadcast(self) -> bool:
        return self.n_bytes < broadcast_limit(self.rows.sparkSession)

    def narrowed_to(self, rows: DataFrame, on: Sequence[str]) -> "Lookup":
        """Filter a large lookup to the join keys present in ``rows``.

        If the result is still too large to broadcast, a salted join replicates only that subset.
        """
        keys = Lookup(rows.select(*on).distinct())
        return Lookup(keys.join_to(self.rows, on, "left_semi"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, or 0 if the session disables broadcast joins."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return 0 if is_disabled else BROADCAST_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure a DataFrame without nested columns and check that it is small enough to broadcast."""
    limit = broadcast_limit(rows.sparkSession)
    return (
        limit > 0
        and (rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0) <= limit
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of a row, excluding the contents of nested columns."""
    variable_cols = (
        name for name, data_type in rows.dtypes if data_type in ("string", "binary")
    )
    fixed_bytes = F.lit(_BYTES_PER_FIELD * len(rows.columns))
    return sum(
        (F.zeroifnull(F.octet_length(name)) for name in variable_cols), fixed_bytes
    )


def with_group_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Add the group sum of ``value_col`` to each row, avoiding a window's single task per group."""
    totals = rows.groupBy(*group_cols).agg(F.sum(value_col).alias(output_col))
    return salted_join(rows, totals, group_cols, spread_by=spread_by)


def _with_salt(rows: DataFrame, spread_by: str, salts: int) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(salts)))
