"""Hot key detection and salting for skewed data.

A shared agency ID, a busy site or one resubmitted shift can account for a large share of a table.
Partial aggregation handles this for sums, but joins and windows would send all of those rows to
one task. These helpers only affect the query plan: results never depend on which keys are hot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr
from pyspark.sql.types import DateType, IntegralType, StructType

from shiftpay.toolkit.frames import extend, null_safe_join, summarize

SALT = "_salt"

# Session config: keys with at most this many rows are never split.
MIN_HOT_ROWS = "spark.shiftpay.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 50_000
_BYTES_PER_ROW = 64
_ROW_ID_COLUMNS = ("entry_id", "punch_id", "plan_id")
_CHEAP_TO_HASH = IntegralType | DateType | StructType
_BYTES_PER_FILTER_WORD = 16
_SAMPLES_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 20_000
_SALTS_PER_PARTITION = 4
# About 600,000 timesheet rows.
_STORED_BYTES_PER_TASK = 8 << 20
_ESTIMATED_SIZE_NODES = ("InMemoryRelation", "LogicalRDD")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_input_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the size of the source tables.

    AQE sizes partitions by compressed bytes. That leaves millions of narrow rows in each,
    too many for a task that buffers them for a sort and several aggregations at once.
    """
    num_partitions = math.ceil(_stored_bytes(df) / _STORED_BYTES_PER_TASK)
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(max(num_partitions, shuffle_partitions(df)), *keys)


def _stored_bytes(df: DataFrame) -> int:
    """Sum the known sizes of a DataFrame's source tables without triggering a job."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    # Cached and checkpointed DataFrames only have size estimates, which are far too high after a join.
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() not in _ESTIMATED_SIZE_NODES
    )
    sizes = (int(str(table.stats().sizeInBytes())) for table in tables)
    return sum(size for size in sizes if size < default_size)


def _is_too_small_to_split(df: DataFrame, min_rows: int) -> bool:
    """Check both estimated size and source row counts, since duplicate rows compress to very small files."""
    if estimated_bytes(df) >= min_rows * _BYTES_PER_ROW:
        return False
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.maxRows().isEmpty()
    )
    distinct_sources = {leaf.semanticHash(): leaf for leaf in sources}.values()
    dataset_class = getattr(
        spark.sparkContext._jvm, "org.apache.spark.sql.classic.Dataset"
    )
    return all(
        dataset_class.ofRows(spark._jsparkSession, leaf).count() <= min_rows
        for leaf in distinct_sources
    )


def _sample(df: DataFrame, fraction: float) -> DataFrame:
    """Sample rows, by ``entry_id`` hash where available so Spark can skip parsing unsampled rows."""
    if "entry_id" not in df.columns:
        return df.sample(fraction, seed=0)
    return df.filter(
        f"shiftrightunsigned(xxhash64(entry_id), 32) < {fraction * 2**32:.0f}"
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` with too many rows for one task, identified by hash."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    salts: int = 1

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Estimate from a sample which keys have more rows than an average shuffle partition.

        There are fewer such keys than partitions, so the result stays small at any data size.
        """
        no_hot_keys = cls(tuple(keys))
        min_rows = int(
            df.sparkSession.conf.get(MIN_HOT_ROWS, str(_DEFAULT_MIN_HOT_ROWS))
        )
        if _is_too_small_to_split(df, min_rows):
            return no_hot_keys
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
        sample = _sample(df, fraction).selectExpr(f"{no_hot_keys._hash} AS key")
        frequent_keys = (
            sample.rollup("key").count().filter(f"count > {min_rows * fraction}")
        )
        counts = dict(frequent_keys.orderBy(desc("count")).take(_MAX_HOT_KEYS))
        threshold = max(
            min_rows * fraction, counts.pop(None, 0) / shuffle_partitions(df)
        )
        hot_key_counts = {
            key: count for key, count in counts.items() if count > threshold
        }
        if not hot_key_counts:
            return no_hot_keys
        num_salts = _SALTS_PER_PARTITION * math.ceil(
            max(hot_key_counts.values()) / threshold
        )
        return cls(no_hot_keys.keys, tuple(sorted(hot_key_counts)), num_salts)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def __or__(self, other: HotKeys) -> HotKeys:
        hashes = tuple(sorted({*self.hashes, *other.hashes}))
        return HotKeys(self.keys, hashes, max(self.salts, other.salts))

    @property
    def test(self) -> str:
        """A SQL predicate that matches rows with a hot key and never evaluates to null."""
        if not self:
            return "false"
        return f"({self._hash} IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)}))"

    @property
    def salted_keys(self) -> tuple[str, ...]:
        return (*self.keys, SALT)

    def scatter(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign a hash-based salt to hot-key rows and salt 0 to all other rows.

        Hash the ``by`` columns if given. Otherwise hash the input partition ID with the row's ID
        columns, falling back to its integral, date and struct columns. This distributes both rows
        within one split and identical rows across splits, and keeps salts stable on task retry.
        """
        id_columns = [name for name in _ROW_ID_COLUMNS if name in df.columns]
        fallback_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, _CHEAP_TO_HASH)
        ]
        hash_inputs = ", ".join(
            by or [*(id_columns or fallback_columns), "spark_partition_id()"]
        )
        salt = (
            f"if({self.test}, int(pmod(xxhash64({hash_inputs}), {self.salts})), 0)"
            if self
            else "0"
        )
        return extend(df, **{SALT: salt})

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt, so it joins to every salted row with the same key."""
        max_salt = f"if({self.test}, {self.salts - 1}, 0)"
        return extend(
            df, **{SALT: f"explode(sequence(0, {max_salt}))" if self else "0"}
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str,
        condition: str | None = None,
    ) -> DataFrame:
        """Perform an inner, left, semi or anti ``null_safe_join``, salting the hot keys."""
        if not self:
            return null_safe_join(facts, lookup, self.keys, how, condition)
        salted_inputs = self.scatter(facts), self.replicate(lookup)
        return null_safe_join(*salted_inputs, self.salted_keys, how, condition).drop(
            SALT
        )

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed fact table to a lookup table with few rows per key, using null-safe equality.

    The lookup is broadcast only if it is within the session's broadcast threshold. Otherwise both
    sides are shuffled and hot keys are salted. If ``facts`` is expensive to compute, pass a cheaper
    DataFrame as ``sample_from`` for hot key detection.
    """
    if is_broadcastable(lookup):
        return null_safe_join(facts, broadcast(lookup), keys, how, condition)
    hot_keys = HotKeys.find(facts if sample_from is None else sample_from, keys)
    return hot_keys.join(facts, lookup, how, condition)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter of ``keys_df``, without shuffling ``df``. Unmatched rows may remain."""
    if is_broadcastable(df) or _broadcast_threshold(df) < _BYTES_PER_FILTER_WORD:
        return df
    # Align the key types, since equal numbers of different types hash differently.
    keys_df = keys_df.select(
        *(col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    word_index, mask = _bloom_word_and_mask(df, keys)
    might_contain = expr(f"{word_index} = _word AND (_bits & {mask}) = {mask}")
    return df.join(broadcast(build_bloom_filter(keys_df, keys)), might_contain, "semi")


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys, with one row per nonzero 64-bit word.

    Its size is bounded by the session's broadcast threshold, regardless of row count or key cardinality.
    """
    word_index, mask = _bloom_word_and_mask(df, keys)
    return summarize(extend(df, _word=word_index), ["_word"], _bits=f"bit_or({mask})")


def _bloom_word_and_mask(df: DataFrame, keys: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for a key's Bloom filter word index and its three-bit mask."""
    key_hash = f"xxhash64({', '.join(keys)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    return (
        f"pmod({key_hash}, {_broadcast_threshold(df) // _BYTES_PER_FILTER_WORD})",
        f"({mask})",
    )
