"""Fixed schemas and code vocabularies shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty columns of a staged charge record, in canonical order.
CANONICAL_FIELDS: list[tuple[str, T.DataType]] = [
    ("hospital_id", T.StringType()),
    ("hospital_name", T.StringType()),
    ("last_updated_on", T.StringType()),
    ("mrf_version", T.StringType()),
    ("description", T.StringType()),
    ("setting", T.StringType()),
    ("code_1", T.StringType()),
    ("code_1_type", T.StringType()),
    ("code_2", T.StringType()),
    ("code_2_type", T.StringType()),
    ("gross_charge", T.DoubleType()),
    ("discounted_cash", T.DoubleType()),
    ("payer_name", T.StringType()),
    ("plan_name", T.StringType()),
    ("negotiated_dollar", T.DoubleType()),
    ("negotiated_percentage", T.DoubleType()),
    ("negotiated_algorithm", T.StringType()),
    ("methodology", T.StringType()),
    ("min_charge", T.DoubleType()),
    ("max_charge", T.DoubleType()),
]

CANONICAL_COLUMNS: list[str] = [name for name, _ in CANONICAL_FIELDS]

CANONICAL_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in CANONICAL_FIELDS]
)

# Code types that identify a billable service in the staging view.
BILLING_CODE_TYPES: tuple[str, ...] = ("CPT", "HCPCS", "MS-DRG", "DRG", "APR-DRG")

# Code types counted as procedure codes by the scorecard coverage metric.
PROCEDURE_CODE_TYPES: tuple[str, ...] = ("CPT", "HCPCS")

# Billing code types of the older staging variant, which has no APR-DRG.
BILLING_CODE_TYPES_WITHOUT_APR_DRG: tuple[str, ...] = ("CPT", "HCPCS", "MS-DRG", "DRG")

# Procedure coverage of the older scorecard variant: CPT only.
CPT_ONLY: tuple[str, ...] = ("CPT",)

# Ranking of JSON code types when choosing an item's two codes; other types rank last.
CODE_TYPE_RANK: dict[str, int] = {"CPT": 0, "HCPCS": 1, "MS-DRG": 2, "DRG": 3, "APR-DRG": 4}
OTHER_CODE_RANK = 99

# Normalised tall-CSV headers bound to canonical text columns.
CSV_TEXT_HEADERS: dict[str, str] = {
    "description": "description",
    "setting": "setting",
    "code|1": "code_1",
    "code|1|type": "code_1_type",
    "code|2": "code_2",
    "code|2|type": "code_2_type",
    "payer_name": "payer_name",
    "plan_name": "plan_name",
    "standard_charge|negotiated_algorithm": "negotiated_algorithm",
    "standard_charge|methodology": "methodology",
}

# Normalised tall-CSV headers bound to canonical price columns.
CSV_PRICE_HEADERS: dict[str, str] = {
    "standard_charge|gross": "gross_charge",
    "standard_charge|discounted_cash": "discounted_cash",
    "standard_charge|negotiated_dollar": "negotiated_dollar",
    "standard_charge|negotiated_percentage": "negotiated_percentage",
    "standard_charge|min": "min_charge",
    "standard_charge|max": "max_charge",
}

# Metadata labels read from a price file's preamble or JSON root.
METADATA_LABELS: tuple[str, ...] = ("hospital_name", "last_updated_on", "version")

# Price-file extensions a run reads.
PRICE_FILE_EXTENSIONS: tuple[str, ...] = ("csv", "json")

SCORECARD_SCHEMA = T.StructType(
    [
        T.StructField("hospital_id", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("mrf_version", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("pct_cash_price_present", T.DoubleType()),
        T.StructField("pct_gross_present", T.DoubleType()),
        T.StructField("pct_negotiated_dollar_present", T.DoubleType()),
        T.StructField("pct_rows_with_cpt", T.DoubleType()),
        T.StructField("distinct_services", T.LongType()),
        T.StructField("distinct_payers", T.LongType()),
    ]
)

SCORECARD_COLUMNS: list[str] = SCORECARD_SCHEMA.fieldNames()
