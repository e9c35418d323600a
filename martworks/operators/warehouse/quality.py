"""Data quality checks for documented but unenforced source constraints and for mart totals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import (
    cast_decimals_to_double,
    alias_columns,
    union_all,
)
from martworks.functions.measures import coalesce_zero, sum_net_amounts, total_with_tax
from martworks.operators.skew import skew_aware_join
from martworks.operators.warehouse.models import (
    CUSTOMERS,
    LINES,
    MARTS,
    NATIONS,
    OFFERS,
    ORDERS,
    PARTS,
    REGIONS,
    SUPPLIERS,
)
from martworks.operators.warehouse.sales import (
    PART_SUPPLIER_KEY,
    aggregate_lines,
    with_geography,
)
from martworks.session import run_concurrently
from martworks.storage.scratch import materialize

# Relative to the larger of two values, or absolute when both are below 1.
DOUBLE_TOLERANCE = 1e-9
# Documented ranges (inclusive) and allowed codes for the raw order lines.
VALID_LINE_RANGES = {
    "quantity": (1, 50),
    "discount": (0, Decimal("0.10")),
    "tax": (0, Decimal("0.08")),
}
VALID_LINE_CODES = {
    "returnflag": ["R", "A", "N"],
    "linestatus": ["F", "O"],
    "shipinstruct": ["DELIVER IN PERSON", "COLLECT COD", "TAKE BACK RETURN", "NONE"],
    "shipmode": ["AIR", "FOB", "MAIL", "RAIL", "REG AIR", "SHIP", "TRUCK"],
}
ROUNDING_TOLERANCE_PER_LINE = Decimal("0.01")


@dataclass(frozen=True)
class Key:
    """The primary key of table `owner`, and the tables that reference it as a foreign key."""

    columns: tuple[str, ...]
    owner: str
    referrers: tuple[str, ...] = ()
    owner_prefix: str = ""
    check_unique: bool = True

    @property
    def label(self) -> str:
        return ",".join(self.columns)

    def columns_in(self, table: str) -> list[str]:
        prefix = self.owner_prefix if table == self.owner else ""
        return [prefix + column for column in self.columns]

    def rules(self) -> dict[str, str]:
        """Map each table to its constraint on this key: uniqueness or referential integrity."""
        unique_rule = {self.owner: "unique"} if self.check_unique else {}
        return unique_rule | dict.fromkeys(self.referrers, "reference")


SOURCE_KEYS = (
    Key(
        ("nationkey",),
        "nation",
        ("src_supplier", "src_customer"),
        "n_",
        check_unique=False,
    ),
    Key(("suppkey",), "src_supplier", ("src_partsupp", "src_lineitem")),
    Key(("custkey",), "src_customer", ("src_orders",)),
    Key(("partkey",), "src_part", ("src_partsupp", "src_lineitem")),
    Key(("orderkey",), "src_orders", ("src_lineitem",)),
    Key(("partkey", "suppkey"), "src_partsupp", ("src_lineitem",)),
    Key(("orderkey", "linenumber"), "src_lineitem"),
)
CHECK_ID_COLUMNS = ["table_name", "key_columns", "rule"]


def _build_check_id_columns(table: str, key: Key) -> list[Column]:
    rule = key.rules()[table]
    return alias_columns(
        table_name=F.lit(table), key_columns=F.lit(key.label), rule=F.lit(rule)
    )


def failing_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[Key] = SOURCE_KEYS
) -> DataFrame:
    """Return each key value that fails a check, with its row count."""
    return union_all(_find_key_violations(tables, key) for key in keys)


def _find_key_violations(tables: Mapping[str, DataFrame], key: Key) -> DataFrame:
    """Find duplicate and orphaned key values by counting them across tables in a single shuffle."""
    table_names = [key.owner, *key.referrers]
    key_values = union_all(
        tables[table]
        .select(*key.columns_in(table), F.lit(i))
        .toDF(*key.columns, "user")
        .dropna()
        for i, table in enumerate(table_names)
    )
    counts = key_values.groupBy(*key.columns).agg(
        *(
            F.count_if(F.col("user") == i).alias(table)
            for i, table in enumerate(table_names)
        )
    )
    failure_conditions = {
        "unique": F.col(key.owner) > 1,
        "reference": F.col(key.owner) == 0,
    }
    check_results = [
        F.struct(
            *_build_check_id_columns(table, key),
            F.when(failure_conditions[rule], F.col(table)).alias("failed_rows"),
        )
        for table, rule in key.rules().items()
    ]
    return (
        counts.filter(F.col(key.owner) != 1)
        .select(
            F.inline(F.array(*check_results)),
            F.concat_ws(",", *key.columns).alias("key_values"),
        )
        .filter("failed_rows > 0")
    )


def summarize_key_checks(
    tables: Mapping[str, DataFrame],
    failures: DataFrame,
    keys: Sequence[Key] = SOURCE_KEYS,
) -> DataFrame:
    """Return one row per check, passed or failed, given the tables and their `failing_keys`.

    Rows with a null key column never fail; they are counted separately.
    """
    count_dfs = [failures]
    for table, df in tables.items():
        checks = [
            F.struct(
                *_build_check_id_columns(table, key),
                F.count("*").alias("rows_checked"),
                F.expr(
                    f"count(*) - count({', '.join(key.columns_in(table))}) AS null_rows"
                ),
            )
            for key in keys
            if table in key.rules()
        ]
        if checks:
            count_dfs.append(
                df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
            )
    count_columns = ["rows_checked", "null_rows", "failed_rows"]
    return (
        union_all(count_dfs)
        .groupBy(*CHECK_ID_COLUMNS)
        .agg(*(coalesce_zero(F.sum(c)).alias(c) for c in count_columns))
    )


def with_line_errors(raw_lines: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of columns failing validation; null for valid lines."""
    known_orders = raw_orders.select("orderkey", F.lit(True).alias("order_known"))
    rules = {
        "orderkey": F.col("order_known"),
        "linenumber": F.col("linenumber") >= 1,
        **{
            column: F.col(column).between(*bounds)
            for column, bounds in VALID_LINE_RANGES.items()
        },
        **{
            column: F.col(column).isin(codes)
            for column, codes in VALID_LINE_CODES.items()
        },
    }
    failed_columns = [
        F.when(is_valid, None).otherwise(column) for column, is_valid in rules.items()
    ]
    reasons = F.nullif(F.concat_ws(",", *failed_columns), F.lit("")).alias("reasons")
    return raw_lines.join(known_orders, "orderkey", "left").select(
        *raw_lines.columns, reasons
    )


def find_order_total_mismatches(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders whose recorded total cannot be reconciled with their lines, with the reason."""
    line_totals = lines.groupBy("order_id").agg(
        *alias_columns(
            line_count=F.count("*"),
            priced_lines=F.count(total_with_tax()),
            line_total=F.sum(total_with_tax()),
        )
    )
    tolerance = F.col("line_count") * ROUNDING_TOLERANCE_PER_LINE
    failure_reason = (
        F.when(orders["order_id"].isNull(), "no_order")
        .when(F.isnull("line_count"), "no_lines")
        .when(F.expr("total_price IS NULL OR priced_lines < line_count"), "incomplete")
        .when(F.expr("abs(total_price - line_total)") > tolerance, "mismatch")
    )
    comparison_df = orders.join(line_totals, "order_id", "full").select(
        "order_id",
        coalesce_zero("line_count").alias("line_count"),
        F.col("total_price").alias("recorded_total"),
        "line_total",
        failure_reason.alias("problem"),
    )
    return cast_decimals_to_double(comparison_df.filter("problem IS NOT NULL"))


def reconcile_marts(staging_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each mart's net revenue with the source total, and count dropped or duplicated lines.

    `staging_dfs` holds all staging models by name. A line's weight in a mart is its join fan-out:
    the number of rows it produces in the mart's joins. Lines are pre-aggregated once by order and
    once by part and supplier, and the marts themselves are computed from those aggregates.
    """
    offers = staging_dfs[OFFERS]
    geography = (staging_dfs[NATIONS], staging_dfs[REGIONS])
    customer_orders = staging_dfs[ORDERS].join(
        with_geography(staging_dfs[CUSTOMERS], *geography), "customer_id"
    )
    supplier_offers = skew_aware_join(
        offers, with_geography(staging_dfs[SUPPLIERS], *geography), "supplier_id"
    )
    part_offers = skew_aware_join(offers, staging_dfs[PARTS], "part_id")
    per_order, per_part_supplier = run_concurrently(
        offers.sparkSession,
        lambda keys: _preaggregate_lines(staging_dfs[LINES], keys),
        [["order_id"], PART_SUPPLIER_KEY],
    )
    join_paths = {
        ORDERS: (per_order, customer_orders, ["order_id"]),
        SUPPLIERS: (per_part_supplier, supplier_offers, PART_SUPPLIER_KEY),
        PARTS: (per_part_supplier, part_offers, PART_SUPPLIER_KEY),
    }

    metric_dfs = []
    for staging_model, (lines, right_df, join_keys) in join_paths.items():
        marts = {
            name: mart for name, mart in MARTS.items() if staging_model in mart.reads
        }
        fanout_df = _compute_join_fanout(lines, right_df, join_keys)
        metric_dfs.append(
            fanout_df.select(F.explode(F.lit(list(marts))).alias("mart"), "*")
        )
        for name, mart in marts.items():
            mart_df = mart.compute(*map({**staging_dfs, LINES: lines}.get, mart.reads))
            total_revenue = coalesce_zero(sum_net_amounts(mart.revenue_column))
            metric_dfs.append(
                mart_df.agg(*alias_columns(mart=F.lit(name), mart_net=total_revenue))
            )

    metrics = union_all(metric_dfs)
    return metrics.groupBy("mart").agg(
        *(F.max(name).alias(name) for name in metrics.columns[1:])
    )


def _preaggregate_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate to one zero-discount line per key, priced at its `merged_lines`' net revenue."""
    totals = aggregate_lines(lines, *keys).selectExpr(
        *keys, "line_count AS merged_lines", "net_revenue AS extended_price"
    )
    return union_all(
        [lines.limit(0), materialize(totals).withColumn("discount", F.lit(0))]
    )


def _compute_join_fanout(
    lines: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    def count_lines_where(condition: str) -> Column:
        return coalesce_zero(F.expr(f"sum(merged_lines) FILTER (WHERE {condition})"))

    match_counts = right_df.groupBy(*join_keys).agg(F.count("*").alias("weight"))
    return lines.join(match_counts, join_keys, "left").agg(
        *alias_columns(
            source_lines=coalesce_zero(F.sum("merged_lines")),
            dropped_lines=count_lines_where("weight IS NULL"),
            multiplied_lines=count_lines_where("weight > 1"),
            source_net=coalesce_zero(F.sum("extended_price")).cast("double"),
        )
    )


def find_changed_rows(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the `row_key` of each row 'added', 'removed' or 'changed' from `old_df` to `new_df`.

    Key matching is null-safe. Doubles within `DOUBLE_TOLERANCE` count as equal, and a column
    missing from one side is treated as null. `changed_columns` lists the columns that differ.
    """
    combined_df = union_all(
        [
            old_df.selectExpr("*", "false _is_new"),
            new_df.selectExpr("*", "true _is_new"),
        ]
    )
    value_fields = sorted(
        set(combined_df.dtypes)
        - set(combined_df.select(*key_columns, "_is_new").dtypes)
    )
    value_struct = F.struct(*(name for name, _ in value_fields))

    def has_changed(name: str, data_type: str) -> Column:
        before = F.col("old")[name]
        after = F.col("new")[name]
        if data_type != "double":
            return ~before.eqNullSafe(after)
        tolerance = DOUBLE_TOLERANCE * F.greatest(
            F.lit(1.0), F.abs(before), F.abs(after)
        )
        return F.coalesce(
            F.abs(before - after) > tolerance, before.isNull() != after.isNull()
        )

    def select_side(name: str, condition: str) -> DataFrame:
        return combined_df.filter(condition).select(
            F.struct(*key_columns).alias("key"), value_struct.alias(name)
        )

    changed_columns = F.concat_ws(
        ",", *(F.when(has_changed(*field), field[0]) for field in value_fields)
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    key_parts = (
        F.coalesce(F.col("key")[name].cast("string"), F.lit("<null>"))
        for name in key_columns
    )
    return (
        select_side("old", "NOT _is_new")
        .join(select_side("new", "_is_new"), "key", "full")
        .select(
            *alias_columns(
                row_key=F.concat_ws("|", *key_parts),
                change_kind=change_kind,
                changed_columns=F.when(change_kind == "changed", changed_columns),
            )
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )
