"""Per-key operations that stay parallel under heavy data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martworks.functions.measures import mean, coalesce_zero, sum_columns
from martworks.storage.scratch import materialize

ROWS_PER_BLOCK = 256
ROWS_PER_SHARE = 100_000
# Salt only this many of the largest keys. Any others hold too small a fraction of rows to matter.
SALTED_KEYS = 10_000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row per key by `order`. Each task shuffles only one candidate per key."""
    return _pick_per_key(rows, keys, F.min_by, order)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the last row per key by `order`. Each task shuffles only one candidate per key."""
    return _pick_per_key(rows, keys, F.max_by, order)


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order: Sequence[Column | str],
) -> DataFrame:
    payload = F.struct(*(column for column in rows.columns if column not in keys))
    selected = rows.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order)).alias("picked")
    )
    return selected.select(*keys, "picked.*")


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup with one or few rows per key, letting adaptive execution split hot keys.

    Spark splits a skewed partition only if the join has its own shuffles, not if it shares its
    partitioning with an upstream or downstream aggregate on the same key. Adding the key's hash to
    the join keys prevents that reuse. Integer keys sort as fast as their hash, so they only get a
    boolean flag derived from it, which adds negligible size to a compressed shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_types = [[dict(side.dtypes)[key] for key in keys] for side in (rows, lookup)]
    if key_types[0] != key_types[1]:
        raise TypeError(
            f"Keys {keys} hash differently as {key_types[0]} and as {key_types[1]}"
        )
    key_hash, join_keys = F.xxhash64(*keys), ["_key_hash", *keys]
    if set(key_types[0]) <= {"int", "bigint"}:
        key_hash, join_keys = key_hash == 0, [*keys, "_key_hash"]
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, lookup))
    return left.join(right, join_keys, how).drop("_key_hash")


def with_salt(
    rows: DataFrame, key: str, value: str, key_counts: DataFrame
) -> DataFrame:
    """Add a salt column, `share`, that splits hot keys but keeps rows with equal `value` together.

    Each salt bucket's distinct values are few enough to collect, and their counts sum to the key's
    distinct count. `key_counts` has two columns: the key and its row count.
    """
    hot_keys = (
        key_counts.toDF("_large", "_rows")
        .filter(F.col("_rows") > ROWS_PER_SHARE)
        .orderBy(F.desc("_rows"), "_large")
        .limit(SALTED_KEYS)
    )
    num_salts = F.coalesce(F.ceil(F.col("_rows") / ROWS_PER_SHARE), F.lit(1))
    with_counts = rows.join(
        F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_large")), "left"
    )
    return with_counts.select(
        *rows.columns, F.pmod(F.xxhash64(value), num_salts).alias("share")
    )


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join with salting, spreading keys that are hot on either side across many tasks.

    Adaptive execution only considers a join's input size and cannot anticipate a large output. Here
    each side of a hot key is split into blocks, and each pair of blocks is joined on its own salt.
    """
    tagged_keys = left.selectExpr(f"{key} _hub", "1 _l", "0 _r").union(
        right.selectExpr(key, "0", "1")
    )
    hot_keys = F.broadcast(
        tagged_keys.groupBy("_hub")
        .agg(
            *(
                F.expr(f"ceil(sum({side}) / {ROWS_PER_BLOCK}) AS {side}")
                for side in ("_l", "_r")
            )
        )
        .filter("_l * _r > 1")
        .orderBy(F.expr("-_l * _r"), "_hub")
        .limit(SALTED_KEYS)
    )

    def add_salts(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return rows.join(hot_keys, F.expr(f"{key} = _hub"), "left").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({', '.join(rows.columns)}), coalesce({salt_col}, 1)) AS {salt_col}",
            f"explode(sequence(0, coalesce({other_salt_col}, 1) - 1)) AS {other_salt_col}",
        )

    joined = add_salts(left, "_l", "_r").join(
        add_salts(right, "_r", "_l"), [key, "_l", "_r"]
    )
    return joined.drop("_l", "_r")


def get_n_smallest_rows(rows: DataFrame, order: Column, count: int) -> DataFrame:
    """Return the `count` rows with the smallest `order`, which must be unique per row.

    A plain limit sends `count` rows from every partition to a single task. Instead, the minimums of
    `2 * count` hash buckets give an upper bound that prefilters to not many more than `count` rows.
    """
    with_sort_key = materialize(rows.withColumn("_order", order))
    buckets = with_sort_key.groupBy(F.pmod(F.xxhash64("_order"), F.lit(2 * count)))
    bucket_minimums = (
        buckets.agg(F.min("_order").alias("least")).orderBy("least").limit(count)
    )
    upper_bound = bucket_minimums.agg(
        F.when(F.count("*") == count, F.max("least"))
    ).scalar()
    candidates = with_sort_key.filter(
        F.coalesce(F.col("_order") <= upper_bound, F.lit(True))
    )
    return candidates.orderBy("_order").limit(count).drop("_order")


def _partition_by_range(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition evenly by `order`, splitting hot keys, and add the partition ID as `_slice`.

    The result is materialized because recomputing it could change the partition boundaries.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    size: Column | None = None,
    tie_breaks: Sequence[str] = (),
) -> DataFrame:
    """Number each key's rows from 0 by `order`, without shuffling a whole key to one task.

    Each row occupies `size` positions (default 1). Rows are range-partitioned, and a row's position
    is its partition's offset plus its offset within that partition. `tie_breaks` extend the sort
    order but are not used for partitioning, so they may hold large values.
    """
    partitioned = _partition_by_range(
        rows.withColumn("_size", F.lit(1) if size is None else size), *keys, *order
    )

    def sum_preceding_sizes(window: WindowSpec) -> Column:
        return coalesce_zero(
            F.sum("_size").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    partition_keys = [*keys, "_slice"]
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*sum_columns("_size"))
        .select(
            *partition_keys,
            sum_preceding_sizes(Window.partitionBy(*keys).orderBy("_slice")).alias(
                "_offset"
            ),
        )
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(*order, *tie_breaks)
    position = F.col("_offset") + sum_preceding_sizes(partition_window)
    return partitioned.join(offsets, partition_keys).select(
        *rows.columns, position.alias(name)
    )


def with_preceding_values(
    rows: DataFrame, keys: Sequence[str], order: str, value: str, count: int
) -> DataFrame:
    """Add `preceding`, an array of `value` from up to `count` preceding rows with the same key.

    Rows are range-partitioned and windowed in parallel. Only a key's first rows in a partition need
    values from earlier partitions, so a second window runs over just the boundary rows.
    """

    def collect_preceding(*partition_cols: Column | str) -> Column:
        window = (
            Window.partitionBy(*partition_cols).orderBy(order).rowsBetween(-count, -1)
        )
        return F.collect_list(value).over(window)

    partition_window = Window.partitionBy(*keys, "_slice").orderBy(order)
    flagged = _partition_by_range(rows, *keys, order).withColumns(
        {
            "preceding": collect_preceding(*keys, "_slice"),
            "_opens": F.row_number().over(partition_window) <= count,
            "_closes": F.lead(order, count).over(partition_window).isNull(),
        }
    )
    complete_rows = flagged.filter("NOT _opens")
    leading_rows = (
        flagged.filter("_opens OR _closes")
        .withColumn("preceding", collect_preceding(*keys))
        .filter("_opens")
    )
    return complete_rows.unionByName(leading_rows).drop("_slice", "_opens", "_closes")


def median_per_key(
    rows: DataFrame, keys: Sequence[str], value: str, bucket_width: int
) -> DataFrame:
    """Compute the exact `median` of a decimal column for each key with non-null values.

    Spark's `median` keeps all of a key's distinct values in one task's memory. Here a histogram
    locates the one or two buckets containing the median, and only their values are ranked.
    """
    value_counts = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(F.struct(*keys).alias("_key"), value)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_bucket", F.floor(F.col(value) / bucket_width))
    )
    # True if the range of `_rows` sorted values ending at rank `_end` contains a middle value.
    contains_median = "_total BETWEEN 2 * (_end - _rows) AND 2 * _end"

    key_window = Window.partitionBy("_key")
    median_buckets = (
        value_counts.groupBy("_key", "_bucket")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_total", F.sum("_rows").over(key_window))
        .withColumn("_end", F.sum("_rows").over(key_window.orderBy("_bucket")))
        .filter(contains_median)
        .selectExpr("_key", "_bucket", "_total", "_end - _rows AS _before")
    )
    bucket_window = Window.partitionBy("_key", "_bucket").orderBy(value)
    return (
        value_counts.join(median_buckets, ["_key", "_bucket"])
        .withColumn("_end", F.col("_before") + F.sum("_rows").over(bucket_window))
        .filter(contains_median)
        .groupBy("_key")
        .agg(mean(value).alias("median"))
        .select("_key.*", "median")
    )
