"""Constraint checks on built tables and validation of a finished load.

Constraint checks run before anything is written.  Per table, all NOT NULL
and CHECK rules are one aggregate; uniqueness is one grouped count; foreign
keys are checked per referenced table on the distinct key values of all
referencing columns stacked together, so the five calendar keys of the fact
cost one anti join against the (broadcast) calendar.

Validation rows have the shape (section, check_name, expected, actual,
passed); a failing check is a row with passed = false, never an exception.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_ratio, within_tolerance
from ..schemas import WAREHOUSE_TABLES, TableSpec
from .warehouse import Warehouse

CHECK_COLUMNS = "section string, check_name string, expected double, actual double, passed boolean"
RULE_COLUMNS = "table_name string, rule string, violations bigint, passed boolean"


class ConstraintViolation(RuntimeError):
    """A built table breaks a declared constraint; nothing was written."""


def _stack(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_rules(name: str, spec: TableSpec, df: DataFrame) -> DataFrame:
    rules = {f"not_null:{c}": F.col(c).isNull() for c in spec.required}
    rules.update({rule: ~F.expr(pred) for rule, pred in spec.checks.items()})
    counts = df.agg(*[F.count_if(cond).alias(rule) for rule, cond in rules.items()])
    long = counts.unpivot([], list(rules), "rule", "violations")
    return long.select(F.lit(name).alias("table_name"), "rule", F.col("violations").cast("bigint"))


def _unique_rule(name: str, spec: TableSpec, df: DataFrame) -> DataFrame:
    groups = df.groupBy(*spec.natural_key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit("unique:" + ",".join(spec.natural_key)).alias("rule"), "violations"
    )


def _foreign_key_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    by_target: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for name, spec in WAREHOUSE_TABLES.items():
        for col, target in spec.foreign_keys.items():
            by_target.setdefault(target, []).append((name, col))
    parts = []
    for (target, pk), refs in by_target.items():
        values = _stack(
            [tables[t].select(F.lit(i).alias("ref"), F.col(c).alias("v")) for i, (t, c) in enumerate(refs)]
        ).where(F.col("v").isNotNull())
        parent = tables[target].select(F.col(pk).alias("v"))
        if target == "dim_date":
            parent = F.broadcast(parent)
        # Count rows, not distinct values: group first so each value is probed once, where it was gathered.
        per_value = values.groupBy("v").agg(*[F.count_if(F.col("ref") == i).alias(f"n{i}") for i in range(len(refs))])
        orphans = per_value.join(parent, "v", "left_anti")
        counted = orphans.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)).cast("bigint").alias(f"n{i}") for i in range(len(refs))])
        rules = [
            F.struct(F.lit(t).alias("table_name"), F.lit(f"fk:{c}").alias("rule"), F.col(f"n{i}").alias("violations"))
            for i, (t, c) in enumerate(refs)
        ]
        parts.append(counted.select(F.inline(F.array(*rules))))
    return _stack(parts)


def constraint_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule and table: violating rows and whether the rule passed."""
    parts = []
    for name, spec in WAREHOUSE_TABLES.items():
        df = tables[name]
        parts.append(_row_rules(name, spec, df))
        parts.append(_unique_rule(name, spec, df))
    parts.append(_foreign_key_rules(tables))
    return _stack(parts).withColumn("passed", F.col("violations") == 0)


def assert_constraints(tables: Mapping[str, DataFrame]) -> list:
    """Raise ConstraintViolation listing failed rules; return all rule rows."""
    rows = constraint_check(tables).collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = "; ".join(f"{r['table_name']} {r['rule']}: {r['violations']}" for r in failed)
        raise ConstraintViolation(f"constraint check failed, nothing written: {detail}")
    return rows


# --------------------------------------------------------------------------
# Load validation
# --------------------------------------------------------------------------

REQUIRED_FACT_KEYS = [
    "customer_sk", "product_sk", "seller_sk", "payment_summary_sk", "purchase_date_sk",
    "estimated_delivery_date_sk",
]
NULLABLE_FACT_KEYS = [
    "review_sk", "customer_geolocation_sk", "seller_geolocation_sk", "approved_date_sk",
    "delivered_carrier_date_sk", "delivered_customer_date_sk",
]


def _rows(df: DataFrame, section: str) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.col("check_name").cast("string"),
        F.col("expected").cast("double"),
        F.col("actual").cast("double"),
        F.col("passed").cast("boolean"),
    )


def check_row_counts(wh: Warehouse, expected: Mapping[str, int]) -> DataFrame:
    spark = wh.fact.sparkSession
    counts = _stack(
        [wh[t].agg(F.count(F.lit(1)).alias("actual")).select(F.lit(t).alias("check_name"), "actual")
         for t in WAREHOUSE_TABLES]
    )
    exp = spark.createDataFrame(
        [(t, float(expected[t]) if expected.get(t) is not None else None) for t in WAREHOUSE_TABLES],
        "check_name string, expected double",
    )
    j = exp.join(counts, "check_name", "left").withColumn(
        "passed", F.coalesce(F.col("actual").cast("double") == F.col("expected"), F.lit(False))
    )
    return _rows(j, "row_counts")


def check_totals(wh: Warehouse, expected: Mapping[str, float]) -> DataFrame:
    measures = {"product_revenue": "product_revenue", "freight_value": "freight_value",
                "total_revenue": "total_item_value"}
    sums = wh.fact.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in measures.items()])
    long = sums.unpivot([], list(measures), "check_name", "actual")
    spark = wh.fact.sparkSession
    exp = spark.createDataFrame(
        [(n, str(expected[n]) if expected.get(n) is not None else None) for n in measures],
        "check_name string, expected_text string",
    )
    j = long.join(exp, "check_name", "left").select(
        "check_name",
        F.col("expected_text").cast("double").alias("expected"),
        "actual",
        F.coalesce(within_tolerance(F.col("actual"), F.col("expected_text")), F.lit(False)).alias("passed"),
    )
    return _rows(j, "totals")


def _null_counts(fact: DataFrame, cols) -> DataFrame:
    counts = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], list(cols), "check_name", "actual")


def check_required_keys(wh: Warehouse) -> DataFrame:
    long = _null_counts(wh.fact, REQUIRED_FACT_KEYS)
    return _rows(long.withColumn("expected", F.lit(0.0)).withColumn("passed", F.col("actual") == 0), "required_keys")


def check_nullable_keys(wh: Warehouse) -> DataFrame:
    long = _null_counts(wh.fact, NULLABLE_FACT_KEYS)
    return _rows(long.withColumn("expected", F.lit(None)).withColumn("passed", F.lit(True)), "nullable_keys")


def check_delivery_metrics(wh: Warehouse) -> DataFrame:
    m = wh.fact.agg(
        F.count_if(F.col("is_late")).cast("double").alias("late_delivery_count"),
        safe_ratio(F.count_if(F.col("is_late")), F.count(F.lit(1))).alias("late_delivery_rate"),
        F.avg("delivery_days").cast("double").alias("average_delivery_days"),
        F.avg("delay_days").cast("double").alias("average_delay_days"),
    )
    names = ["late_delivery_count", "late_delivery_rate", "average_delivery_days", "average_delay_days"]
    long = m.unpivot([], names, "check_name", "actual")
    passed = F.when(F.col("check_name") == "late_delivery_count", F.col("actual") >= 0).otherwise(
        F.col("actual").isNotNull()
    )
    return _rows(
        long.withColumn("expected", F.lit(None)).withColumn("passed", F.coalesce(passed, F.lit(False))), "delivery"
    )


def check_review_metric(wh: Warehouse) -> DataFrame:
    m = wh["dim_review"].agg(F.avg("review_score").cast("double").alias("actual"))
    return _rows(
        m.select(
            F.lit("average_review_score").alias("check_name"),
            F.lit(None).alias("expected"),
            "actual",
            F.col("actual").isNotNull().alias("passed"),
        ),
        "review",
    )


def load_validation_report(
    wh: Warehouse, expected_rows: Mapping[str, int], expected_totals: Mapping[str, float]
) -> DataFrame:
    """All validation rows plus one overall verdict row."""
    rows = _stack(
        [
            check_row_counts(wh, expected_rows),
            check_totals(wh, expected_totals),
            check_required_keys(wh),
            check_nullable_keys(wh),
            check_delivery_metrics(wh),
            check_review_metric(wh),
        ]
    )
    summary = rows.agg(F.count_if(~F.col("passed")).cast("double").alias("actual")).select(
        F.lit("summary").alias("section"),
        F.lit("overall").alias("check_name"),
        F.lit(0.0).alias("expected"),
        "actual",
        (F.col("actual") == 0).alias("passed"),
    )
    return rows.unionByName(summary)
