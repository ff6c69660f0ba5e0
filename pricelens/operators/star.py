"""The modelled chain over staged charges, built once and shared lazily."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from pricelens.operators import insights, marts, model, scorecard
from pricelens.schema import BILLING_CODE_TYPES, PROCEDURE_CODE_TYPES


class StarSchema:
    """Staging view, dimensions, fact and marts derived from one staged table.

    Each attribute is a lazy DataFrame; nothing runs until an action.  A job
    that reads one mart several times should write it first (see
    plans.modelling.build_marts) rather than recompute it.
    """

    def __init__(
        self,
        charges: DataFrame,
        code_types: Sequence[str] = BILLING_CODE_TYPES,
        procedure_types: Sequence[str] = PROCEDURE_CODE_TYPES,
    ):
        self.charges = charges
        self.code_types = tuple(code_types)
        self.procedure_types = tuple(procedure_types)

    @cached_property
    def staged(self) -> DataFrame:
        return model.stage_charges(self.charges, self.code_types)

    @cached_property
    def services(self) -> DataFrame:
        return model.dim_service(self.staged)

    @cached_property
    def hospitals(self) -> DataFrame:
        return model.dim_hospital(self.staged)

    @cached_property
    def fact(self) -> DataFrame:
        return model.fact_charges(self.staged)

    @cached_property
    def coded(self) -> DataFrame:
        return model.coded_charges(self.charges, self.code_types)

    @cached_property
    def prices(self) -> DataFrame:
        return marts.service_hospital_prices(self.fact)

    @cached_property
    def comparison(self) -> DataFrame:
        return marts.cash_price_comparison(self.prices, self.services, self.hospitals)

    @cached_property
    def variation(self) -> DataFrame:
        return marts.price_variation(self.comparison)

    @cached_property
    def cash_vs_negotiated(self) -> DataFrame:
        return marts.cash_vs_negotiated(self.comparison)

    @cached_property
    def comparable(self) -> DataFrame:
        return marts.comparable_services(self.comparison, code_types=self.code_types)

    @cached_property
    def summary(self) -> DataFrame:
        return insights.service_summary(self.comparable)

    @cached_property
    def ranks(self) -> DataFrame:
        return insights.rank_hospitals(self.comparable)

    @cached_property
    def scorecard(self) -> DataFrame:
        return scorecard.quality_scorecard(self.charges, self.procedure_types)
