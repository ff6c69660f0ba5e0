"""Data checks on the modelled tables; each returns its failing rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_nulls(df: DataFrame, model: str, column: str) -> DataFrame:
    """One row: how many rows of `model` have a NULL `column`."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "failures"
    )


def check_not_null(staged: DataFrame, hospitals: DataFrame, services: DataFrame) -> DataFrame:
    """NULL counts for staging hospital_id and description and both dimension keys."""
    parts = [
        count_nulls(staged, "stg_standard_charges", "hospital_id"),
        count_nulls(staged, "stg_standard_charges", "description"),
        count_nulls(hospitals, "dim_hospital", "hospital_id"),
        count_nulls(services, "dim_service", "service_key"),
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL values of `column` found in two or more rows, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "occurrences",
        )
    )


def check_unique(hospitals: DataFrame, services: DataFrame) -> DataFrame:
    """Repeated keys of dim_hospital and dim_service."""
    return repeated_values(hospitals, "dim_hospital", "hospital_id").unionByName(
        repeated_values(services, "dim_service", "service_key")
    )


def check_relationship(
    child: DataFrame, parent: DataFrame, column: str = "hospital_id", field: str | None = None
) -> DataFrame:
    """Non-NULL `column` values of `child` missing from `parent`.`field`, with the child rows carrying each."""
    field = field or column
    keys = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull())
    counts = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    return counts.join(keys, column, "left_anti")


def check_range(fact: DataFrame, column: str = "gross_charge", min_value: float = 0.0) -> DataFrame:
    """Fact rows whose `column` is below `min_value`; NULL passes."""
    return fact.filter(F.col(column) < F.lit(min_value))


def _line(test: str, severity: str, failures) -> Column:
    return F.named_struct(
        F.lit("test"), F.lit(test), F.lit("severity"), F.lit(severity), F.lit("failures"), failures.cast("bigint")
    )


def _key_lines(df: DataFrame, model: str, column: str) -> DataFrame:
    """not_null and unique lines of one key from a single grouping of the model."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    nulls = F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0))
    repeats = F.count_if(F.col(column).isNotNull() & (F.col("_n") > 1))
    lines = F.array(_line(f"not_null:{model}.{column}", "error", nulls), _line(f"unique:{model}.{column}", "error", repeats))
    return counts.agg(lines.alias("l")).select(F.explode("l").alias("l")).select("l.*")


def quality_report(staged: DataFrame, hospitals: DataFrame, services: DataFrame) -> DataFrame:
    """One line per declared check: failures, severity and pass / warn / fail status.

    Each dimension key is grouped once for its NULL and repeated values.  The
    checks of the staging view and of the fact, which holds its rows with a
    billing code, come from one row of counts per hospital.  So the charges
    are read three times, also when the dimensions are computed anew.
    """
    coded = F.col("billing_code").isNotNull()
    by_hospital = staged.groupBy(F.col("hospital_id").alias("staged_id")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("description").isNull()).alias("undescribed"),
        F.count_if(coded).alias("coded"), F.count_if(coded & (F.col("gross_charge") < 0)).alias("negative"),
    )
    known = hospitals.groupBy(F.col("hospital_id").alias("known_id")).agg(F.count("*").alias("entries"))
    both = by_hospital.join(known, F.col("staged_id").eqNullSafe(F.col("known_id")), "full")
    staged_id, known_id, entries = F.col("staged_id"), F.col("known_id"), F.col("entries")

    def total(count: str, where: Column | None = None) -> Column:
        return F.coalesce(F.sum(count if where is None else F.when(where, F.col(count))), F.lit(0))

    lines = both.agg(
        F.array(
            _line("not_null:stg_standard_charges.hospital_id", "error", total("rows", staged_id.isNull())),
            _line("not_null:stg_standard_charges.description", "error", total("undescribed")),
            _line("not_null:dim_hospital.hospital_id", "error", total("entries", known_id.isNull())),
            _line("unique:dim_hospital.hospital_id", "error", F.count_if(known_id.isNotNull() & (entries > 1))),
            _line("relationships:fct_standard_charges.hospital_id", "error", total("coded", staged_id.isNotNull() & entries.isNull())),
            _line("accepted_range:fct_standard_charges.gross_charge", "warn", total("negative")),
        ).alias("l")
    ).select(F.explode("l").alias("l")).select("l.*")
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    return lines.unionByName(_key_lines(services, "dim_service", "service_key")).select("test", "severity", "failures", status.alias("status"))


def service_description_ties(pair_counts: DataFrame) -> DataFrame:
    """Services whose canonical description is a tie between pairs, for curation.

    Takes the per-pair row counts of dim_service and keeps codes where two
    or more (description, setting) pairs share the largest count.
    """
    per_code = Window.partitionBy("billing_code", "billing_code_type")
    top = pair_counts.withColumn("top_rows", F.max("n_rows").over(per_code)).filter(
        F.col("n_rows") == F.col("top_rows")
    )
    return (
        top.groupBy("billing_code", "billing_code_type", "top_rows")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_tied"))
        .filter(F.col("n_tied") >= 2)
        .select(
            F.concat(F.col("billing_code"), F.lit("-"), F.col("billing_code_type")).alias("service_key"),
            F.col("top_rows").cast("bigint").alias("top_rows"),
            "n_tied",
        )
    )
