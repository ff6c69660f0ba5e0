"""Star schema over staged charges: staging view, two dimensions and the fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import billing_code, billing_code_type, parse_update_date, service_key
from pricelens.schema import BILLING_CODE_TYPES

STAGED_COLUMNS = [
    "hospital_id", "hospital_name", "last_updated_on", "mrf_version", "description",
    "setting", "billing_code", "billing_code_type", "gross_charge", "discounted_cash",
    "payer_name", "plan_name", "negotiated_dollar", "min_charge", "max_charge", "methodology",
]

FACT_COLUMNS = [
    "hospital_id", "service_key", "setting", "payer_name", "plan_name", "gross_charge",
    "discounted_cash", "negotiated_dollar", "min_charge", "max_charge", "methodology",
]


def stage_charges(charges: DataFrame, code_types: Sequence[str] = BILLING_CODE_TYPES) -> DataFrame:
    """The staging view: pick the billing code and type, and parse the update date.

    One row per staged charge row, repeats kept.  Types match exactly, so
    'cpt' or ' CPT' is not a billing type here.
    """
    return charges.select(
        "hospital_id",
        "hospital_name",
        parse_update_date("last_updated_on").alias("last_updated_on"),
        "mrf_version",
        "description",
        "setting",
        billing_code(code_types).alias("billing_code"),
        billing_code_type(code_types).alias("billing_code_type"),
        "gross_charge",
        "discounted_cash",
        "payer_name",
        "plan_name",
        "negotiated_dollar",
        "min_charge",
        "max_charge",
        "methodology",
    )


def description_pair_counts(staged: DataFrame) -> DataFrame:
    """Rows per (billing code, type, description, setting), NULL setting a value.

    The aggregation is partial before the shuffle, so a hot code costs one row
    per pair and partition, not one per charge.
    """
    return (
        staged.filter(F.col("billing_code").isNotNull())
        .groupBy("billing_code", "billing_code_type", "description", "setting")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def dim_service(staged: DataFrame) -> DataFrame:
    """One row per (billing code, type) with its most frequent description and setting.

    Ties in row count go to the smallest description, then the smallest
    setting with NULL last, so reruns pick the same pair.
    """
    pairs = description_pair_counts(staged)
    best_first = Window.partitionBy("billing_code", "billing_code_type").orderBy(
        F.col("n_rows").desc(),
        F.col("description").asc_nulls_last(),
        F.col("setting").asc_nulls_last(),
    )
    return (
        pairs.withColumn("_pick", F.row_number().over(best_first))
        .filter(F.col("_pick") == 1)
        .select(
            service_key().alias("service_key"),
            "billing_code",
            "billing_code_type",
            F.col("description").alias("canonical_description"),
            "setting",
        )
    )


def dim_hospital(staged: DataFrame) -> DataFrame:
    """Each hospital's (name, version) pairs with the hospital's latest update date.

    The latest date spans all of a hospital's rows, whatever their name or
    version.  The window runs over the grouped pairs, never over the charges.
    """
    pairs = staged.groupBy("hospital_id", "hospital_name", "mrf_version").agg(
        F.max("last_updated_on").alias("_latest")
    )
    per_hospital = Window.partitionBy("hospital_id")
    return pairs.select(
        "hospital_id",
        "hospital_name",
        "mrf_version",
        F.max("_latest").over(per_hospital).alias("mrf_last_updated"),
    )


def fact_charges(staged: DataFrame) -> DataFrame:
    """Staged rows that carry a billing code, with their service key.

    The key is a function of the row's own code and type, and dim_service has
    exactly one row per such pair, so attaching it needs no join.
    """
    return staged.filter(F.col("billing_code").isNotNull()).select(
        "hospital_id",
        service_key().alias("service_key"),
        *FACT_COLUMNS[2:],
    )


def coded_charges(charges: DataFrame, code_types: Sequence[str] = BILLING_CODE_TYPES) -> DataFrame:
    """Staged charges that carry a billing code, with all their columns and their service key."""
    coded = charges.withColumns({"billing_code": billing_code(code_types), "billing_code_type": billing_code_type(code_types)})
    return coded.filter(F.col("billing_code").isNotNull()).withColumn("service_key", service_key())
