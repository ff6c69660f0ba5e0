"""Choice of a charge row's billing code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.schema import BILLING_CODE_TYPES


def billing_code(code_types: Sequence[str] = BILLING_CODE_TYPES) -> Column:
    """code_1 when its type is a billing type, else code_2 when its type is one.

    Code and type are coalesced separately, so slot 1 (NULL, CPT) with slot 2
    (J1450, HCPCS) gives code J1450 with type CPT.
    """
    return F.coalesce(
        F.when(F.col("code_1_type").isin(*code_types), F.col("code_1")),
        F.when(F.col("code_2_type").isin(*code_types), F.col("code_2")),
    )


def billing_code_type(code_types: Sequence[str] = BILLING_CODE_TYPES) -> Column:
    """The billing type chosen from the two type slots alone."""
    return F.coalesce(
        F.when(F.col("code_1_type").isin(*code_types), F.col("code_1_type")),
        F.when(F.col("code_2_type").isin(*code_types), F.col("code_2_type")),
    )


def service_key(code: Column | str = "billing_code", code_type: Column | str = "billing_code_type") -> Column:
    """'J1450-HCPCS': the code, a hyphen, then its type (NULL if either is NULL)."""
    code = F.col(code) if isinstance(code, str) else code
    code_type = F.col(code_type) if isinstance(code_type, str) else code_type
    return F.concat(code, F.lit("-"), code_type)
