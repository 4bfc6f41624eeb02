"""Skew-resistant aggregations and joins by key."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagestrata.workspace import shuffle_partitions

# Maximum Bloom filter size, in 64-bit words. The false positive rate is about 1 in 130 at the
# default number of keys per word, and 1 in 6 at the maximum.
MAX_FILTER_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_MOST_KEYS_PER_WORD = 16
# Tables with at most this many keys use a plain join; Spark broadcasts them if small in bytes.
FEW_KEYS = 100_000
# Join keys with more rows than this are salted across tasks. Fan-out joins use a lower threshold.
HOT_KEY_ROWS = 200_000
HOT_FAN_OUT_ROWS = 1_000
# Maximum number of keys to salt. Each remaining key holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Salts are hash-partitioned, so several are needed per task to balance the load.
_SALTS_PER_TASK = 32


def _pick_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    if len(order_by) == 1:
        # Unlike a struct, separate columns allow column pruning and hash aggregation of numerics.
        value_aggs = (
            agg_func(F.col(name), F.col(*order_by)).alias(name) for name in value_cols
        )
        return rows.groupBy(*keys).agg(*aggregates, *value_aggs)
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_picked")
    return (
        rows.groupBy(*keys)
        .agg(selected_row, *aggregates)
        .select("*", "_picked.*")
        .drop("_picked")
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``, plus any aggregates.

    Unlike a window, this aggregates map-side before the shuffle. The ordering columns must not be
    null, and may tie only between identical rows.
    """
    return _pick_per_key(F.max_by, rows, keys, order_by, aggregates)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``, plus any aggregates."""
    return _pick_per_key(F.min_by, rows, keys, order_by, aggregates)


def top_per_key(
    rows: DataFrame, key: str, order_by: Sequence[Column | str], limit: int, rank: str
) -> DataFrame:
    """Rank and keep the top ``limit`` rows per key; Spark limits each task before the shuffle."""
    ranked = rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= limit)


def fits_bloom_filter(num_keys: int) -> bool:
    """Return whether a maximum-size Bloom filter is still selective for ``num_keys`` keys."""
    return num_keys <= MAX_FILTER_WORDS * _MOST_KEYS_PER_WORD


def _build_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], num_keys: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter word table for ``num_keys`` keys and the join condition to probe it."""
    num_words = min(MAX_FILTER_WORDS, num_keys // _KEYS_PER_WORD + 1)

    def get_index_and_mask(df: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*(df[key] for key in keys))
        positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        )
        return F.shiftrightunsigned(key_hash, 18) % num_words, reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word_index, mask = get_index_and_mask(build_side)
    bloom_filter = build_side.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    word_index, mask = get_index_and_mask(rows)
    return F.broadcast(bloom_filter), (word_index == bloom_filter["word"]) & (
        mask.bitwiseAND(bloom_filter["bits"]) == mask
    )


def bloom_prefilter(
    rows: DataFrame, included: DataFrame, keys: Sequence[str], num_keys: int
) -> DataFrame:
    """Drop most rows whose keys are not in ``included``, with no shuffle and no false negatives.

    Broadcasts a Bloom filter sized for ``num_keys`` keys. If they do not fit in
    ``MAX_FILTER_WORDS`` words, all rows are returned. An exact join must follow in either case.
    """
    if not fits_bloom_filter(num_keys):
        return rows
    return rows.join(*_build_bloom_filter(rows, included, keys, num_keys), "left_semi")


def bloom_anti_join(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str], num_keys: int
) -> DataFrame:
    """Perform an exact, null-safe anti join against the ``num_keys`` keys in ``excluded``.

    Only rows that match the Bloom filter are shuffled.
    """
    excluded = excluded.select(*(F.col(key).alias(f"_gone_{key}") for key in keys))
    join_condition = [rows[key].eqNullSafe(excluded[f"_gone_{key}"]) for key in keys]
    if not fits_bloom_filter(num_keys):
        return rows.join(excluded, join_condition, "left_anti")
    bloom_filter, might_match = _build_bloom_filter(
        rows, excluded.toDF(*keys), keys, num_keys
    )
    false_positives = rows.join(bloom_filter, might_match, "left_semi").join(
        excluded, join_condition, "left_anti"
    )
    return rows.join(bloom_filter, might_match, "left_anti").union(false_positives)


def bloom_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], num_keys: int
) -> DataFrame:
    """Left join to a materialised table of ``num_keys`` keys when most rows have no match.

    Rows rejected by the Bloom filter are padded with nulls without a shuffle.
    """
    if num_keys <= FEW_KEYS or not fits_bloom_filter(num_keys):
        return rows.join(lookup, list(keys), "left")
    bloom_filter, might_match = _build_bloom_filter(rows, lookup, keys, num_keys)
    joined = rows.join(bloom_filter, might_match, "left_semi").join(
        lookup, list(keys), "left"
    )
    return joined.unionByName(
        rows.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def _estimate_salt_counts(
    rows: DataFrame, key: str, skew_threshold: int
) -> dict[int, int]:
    """Detect hot keys by sampling, and map each key's hash to a salt count based on its size."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / skew_threshold)
    key_counts = (
        rows.select(key).sample(fraction, seed=0).groupBy(F.xxhash64(key)).count()
    )
    hot_keys = key_counts.filter(F.col("count") > skew_threshold * fraction).orderBy(
        F.desc("count")
    )
    num_partitions = shuffle_partitions(rows.sparkSession)
    return {
        key_hash: _SALTS_PER_TASK
        * min(num_partitions, math.ceil(sample_count / fraction / skew_threshold))
        for key_hash, sample_count in hot_keys.take(MAX_HOT_KEYS)
    }


def _salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    skew_threshold: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt rows whose first key is hot and replicate their matches in ``lookup``.

    Returns both sides of the join and the join keys.
    """
    salt_counts = _estimate_salt_counts(rows, keys[0], skew_threshold)
    if not salt_counts:
        return rows, lookup, list(keys)
    key_hash = F.xxhash64(keys[0])
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    num_salts = F.when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(row_id), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted, replicated, [*keys, "_salt"]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Left or inner join that spreads hot values of the first join key across tasks.

    Rows with a hot key are salted by ``row_id``, and only their matches in ``lookup`` are
    replicated. Spark's built-in skew handling does not apply when ``lookup`` is the result of an
    aggregation by the same key, which is the usual case here.
    """
    rows, lookup, join_keys = _salt_hot_keys(rows, lookup, keys, row_id, HOT_KEY_ROWS)
    return rows.join(lookup, join_keys, how).drop("_salt")


def fan_out_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    num_rows: float = math.inf,
) -> DataFrame:
    """Salted inner join for rows with many matches each, where output size dominates the cost.

    Spark sizes tasks by their input, so one task would otherwise produce most of the output. Uses
    a plain join if ``num_rows`` is known and too small for any key to be hot.
    """
    if num_rows <= HOT_FAN_OUT_ROWS:
        return rows.join(lookup, list(keys))
    rows, lookup, join_keys = _salt_hot_keys(
        rows, lookup, keys, row_id, HOT_FAN_OUT_ROWS
    )
    partitioning = shuffle_partitions(rows.sparkSession), *join_keys
    return (
        rows.repartition(*partitioning)
        .join(lookup.repartition(*partitioning), join_keys)
        .drop("_salt")
    )
