"""The fleet pipeline over a folder of input tables.

``Fleet`` wires the operators into the report's three paths (load,
reprice, analyse) and hands out lazily built DataFrames.  Nothing here
triggers a Spark job except counting the ledger's lines and reading a tariff's few valid tiers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.functions.ages import AS_OF_YEAR
from fleetcost.functions.months import billing_year
from fleetcost.operators import cleaning, enrichment, tariffs
from fleetcost.session import checkpointed
from fleetcost.sources import registry, tables

# Folder of the fleet's shared files, as the file listing names it.
SHARED_FOLDER = "/dados/frota"

# Report fields a saved filter can name, with the priced column each reads.
FILTER_FIELDS = {
    "YEAR": "year",
    "MONTH": "month",
    "EQUIPMENT_TYPE": "equip_type",
    "EQUIPMENT_BRAND": "brand",
    "EQUIPMENT_MODEL": "model",
    "EQUIP_VAL_BUCKET": "tier",
    "LICENSE_PLATE": "plate",
    "FUNDO": "fund",
    "ENTRY_TYPE": "entry_type",
}

# Facet fields of the filter panel, with the priced column each lists.
FACET_FIELDS = {
    "year": "year", "month": "month", "equip_type": "equip_type", "brand": "brand",
    "model": "model", "tier": "tier", "plate": "plate", "fund": "fund", "entry_type": "entry_type",
}

PRICED_COLUMNS = enrichment.FACT_COLUMNS + ["year", "tier", "fee", "difference"]


class Fleet:
    """Lazily built tables of one run over the input folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, shared_folder: str = SHARED_FOLDER,
                 as_of_year: int = AS_OF_YEAR, tariff_id: str = tariffs.STANDING_TARIFF):
        self.spark = spark
        self.root = root
        self.shared_folder = shared_folder
        self.as_of_year = as_of_year
        self.tariff_id = tariff_id

    # ---- inputs -------------------------------------------------------------
    @cached_property
    def raw_ledger(self) -> DataFrame:
        return tables.ledger_entries(self.spark, self.root)

    @cached_property
    def files(self) -> DataFrame:
        return tables.source_files(self.spark, self.root)

    @cached_property
    def sheets(self) -> DataFrame:
        return tables.registry_sheets(self.spark, self.root)

    @cached_property
    def cells(self) -> DataFrame:
        return tables.registry_cells(self.spark, self.root)

    @cached_property
    def tiers(self) -> DataFrame:
        return tables.tariff_tiers(self.spark, self.root)

    # ---- load path ----------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_ledger(self.raw_ledger, rows=self.raw_ledger.count())

    @cached_property
    def discovered(self) -> DataFrame:
        return registry.discover_registries(self.files, self.shared_folder)

    @cached_property
    def conformed(self) -> DataFrame:
        return registry.conform_registry(self.discovered, self.sheets, self.cells)

    @cached_property
    def lookup(self) -> DataFrame:
        return enrichment.registry_lookup(self.conformed)

    @cached_property
    def facts(self) -> DataFrame:
        return enrichment.build_facts(self.clean, self.lookup, self.as_of_year)

    # ---- reprice path -------------------------------------------------------
    @cached_property
    def validated_tariffs(self) -> DataFrame:
        return tariffs.validate_tariff(self.tiers)

    @cached_property
    def parsed_tariffs(self) -> DataFrame:
        return tariffs.parse_tariff(self.tiers)

    @cached_property
    def standing_tiers(self) -> list[tariffs.Tier]:
        loaded = tariffs.load_tiers(self.parsed_tariffs.filter(F.col("tariff_id") == self.tariff_id))
        return loaded.get(self.tariff_id, [])

    @cached_property
    def tier_order(self) -> list[str]:
        return tariffs.tier_order(self.standing_tiers)

    def price(self, facts: DataFrame) -> DataFrame:
        """Billing year, tier, fee and difference under the standing tariff."""
        priced = tariffs.price(facts, self.parsed_tariffs, self.tariff_id)
        return priced.withColumns({
            "year": billing_year("month"),
            "difference": F.col("fee") - F.col("current_payment"),
        })

    @cached_property
    def base(self) -> DataFrame:
        """All facts priced under the standing tariff, before any filter."""
        return self.price(self.facts).select(*PRICED_COLUMNS)

    @staticmethod
    def default_filter() -> Column:
        """The report's default filters: every non-null year, month, type, brand
        and tier; only the year can be null, so this keeps rows with a year."""
        return F.col("year").isNotNull()

    @cached_property
    def priced(self) -> DataFrame:
        """Repriced facts after the default filters."""
        return self.base.filter(self.default_filter())

    @cached_property
    def priced_checkpoint(self) -> DataFrame:
        """The repriced facts written once to the checkpoint folder.

        Jobs that build many reports from them read this copy instead of
        re-running the whole load path per report; it also cuts lineage,
        so a lost executor re-reads the checkpoint rather than the ledger.
        """
        return checkpointed(self.priced)
