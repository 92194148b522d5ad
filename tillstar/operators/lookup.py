"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil

from tillstar.schema import FILE_ORDER

JoinKey = str | tuple[str, ...]

# A salt bucket is sized like an average shuffle partition, capped at a thousandth of all rows.
_MIN_SALT_BUCKETS = 1000
_SAMPLE_ROWS_PER_BUCKET = 100
# Columns that distinguish otherwise identical facts, messages and archived rows.
_ROW_IDS = ("sale_id", "msg_offset", *FILE_ORDER)
_SIZE_PREFIXES = ("", "k", "m", "g", "t", "p")

_HOT_KEY_CACHE_SIZE = 256
_hot_key_cache: dict[tuple, dict[int, int]] = {}


def lookup_join(
    rows: DataFrame, lookups: Mapping[JoinKey, DataFrame], how: str = "left"
) -> DataFrame:
    """Join `rows` to each lookup table on its join key, which has the same name on both sides.

    Spark broadcasts the tables that are small enough. For the others, `rows` is first sampled for
    hot keys to salt, so it should be cheap to rescan.
    """
    hot_keys = find_hot_keys(
        rows,
        [key for key, lookup_df in lookups.items() if not is_broadcastable(lookup_df)],
    )
    for key, lookup_df in lookups.items():
        rows = salted_join(rows, lookup_df, key, hot_keys.get(key, {}), how)
    return rows


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: JoinKey,
    hot_keys: Mapping[int, int],
    how: str = "left",
) -> DataFrame:
    """Join `rows` to `lookup_df`, distributing the rows of each hot key across salt buckets.

    Only lookup rows with a hot key are replicated, once per bucket. The salt is a hash of the
    row's id, or of all its columns if it has none, so it is deterministic across task retries.
    Null keys are salted like any other.
    """
    key_columns = _get_key_columns(key)
    if not hot_keys:
        return rows.join(lookup_df, key_columns, how)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in hot_keys.items()
    )
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    num_buckets = f"if({_key_hash_expr(key)} IN ({hot_hashes}), map({map_entries})[{_key_hash_expr(key)}], 1)"
    id_columns = tuple(name for name in _ROW_IDS if name in rows.columns) or tuple(
        rows.columns
    )
    salted = rows.selectExpr(
        "*", f"int(pmod({_key_hash_expr(id_columns)}, {num_buckets})) AS _lane"
    )
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_buckets} - 1)) AS _lane"
    )
    return salted.join(replicated, [*key_columns, "_lane"], how).drop("_lane")


def find_hot_keys(
    rows: DataFrame, keys: Sequence[JoinKey]
) -> dict[JoinKey, dict[int, int]]:
    """For each join key, map the hashes of its hot values to their salt bucket counts.

    At most about one value per key and bucket is collected to the driver, regardless of input
    size. The values affect only a join's partitioning, never its result. Each key is sampled once
    per table version and cached, regardless of which other columns a job reads.
    """
    num_buckets = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MIN_SALT_BUCKETS,
    )
    cache_keys = {
        key: (key, num_buckets, _fingerprint_plan(rows.select(_get_key_columns(key))))
        for key in keys
    }
    hot_keys = {
        key: _hot_key_cache.get(cache_key) for key, cache_key in cache_keys.items()
    }
    if uncached_keys := [key for key in keys if hot_keys[key] is None]:
        hot_keys |= _sample_hot_keys(
            rows, uncached_keys, num_buckets * _SAMPLE_ROWS_PER_BUCKET
        )
        if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
        _hot_key_cache.update({cache_keys[key]: hot_keys[key] for key in uncached_keys})
    return hot_keys


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, prefix = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** _SIZE_PREFIXES.index(prefix)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the broadcast threshold."""
    return _estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def _sample_hot_keys(
    rows: DataFrame, keys: Sequence[JoinKey], sample_size: int
) -> dict[JoinKey, dict[int, int]]:
    """Estimate hot keys and their salt bucket counts from about `sample_size` rows."""
    hot_keys: dict[JoinKey, dict[int, int]] = {key: {} for key in keys}
    if (row_count := rows.count()) <= _SAMPLE_ROWS_PER_BUCKET:
        return hot_keys
    sample = rows.sample(fraction=min(sample_size / row_count, 1.0), seed=0)
    bucket_counts = (
        sample.selectExpr(
            f"posexplode(array({', '.join(map(_key_hash_expr, keys))})) AS (index, value)"
        )
        .groupBy("index", "value")
        .agg(ceil(F.count("*") / _SAMPLE_ROWS_PER_BUCKET).alias("lanes"))
        .filter("lanes > 1")
    )
    for key_index, key_hash, num_buckets in sorted(
        bucket_counts.collect(), key=lambda row: -row.lanes
    ):
        hot_keys[keys[key_index]][key_hash] = num_buckets
    return hot_keys


def _fingerprint_plan(rows: DataFrame) -> tuple[int, int]:
    """Return a fingerprint that is stable while the plan, input paths and sizes are unchanged."""
    return _get_optimized_plan(rows).semanticHash(), _estimate_size_bytes(rows)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(_get_optimized_plan(rows).stats().sizeInBytes()))


def _get_optimized_plan(rows: DataFrame):
    # PySpark's public API exposes the optimised plan and its statistics only as printed text.
    return rows._jdf.queryExecution().optimizedPlan()


def _get_key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash_expr(key: JoinKey) -> str:
    return f"xxhash64({', '.join(_get_key_columns(key))})"
