"""One report of possible typing errors across the analysis charts.

Each chart's figures get an interquartile check (k = 1.5, strict fences)
and the flagged rows are stacked under the chart's name.  Columns a check
does not have stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.operators import reports
from fleetcost.operators.outliers import iqr_outliers as _iqr_outliers

# Minimum rows of a per-category group before its figures are checked.
MIN_GROUP_ROWS = 4

# Chart names, as the report shows them; '{fund}' is FAP or DPA.
TIER_PIE = "Distribuição por Faixa (Pie)"
FUND_COUNTS = "{fund} — Quantidade por Faixa e Mês"
FUND_SHARES = "{fund} — Composição por Faixa"
FUND_TOP_MODELS = "{fund} — Top 10 Marcas/Equipamentos"
AGE_DISTRIBUTION = "Distribuição da Frota por Faixa de Idade"
ENTRY_TYPES_BY_AGE = "Ativadores por Faixa de Idade"

REPORT_COLUMNS = {
    "grafico": "string", "bracket_name": "string", "month": "string", "equip_val_bucket": "string",
    "marca_modelo": "string", "age_bucket": "string", "entry_type": "string", "count": "bigint",
    "pct": "double", "outlier_lower": "double", "outlier_upper": "double",
}


def _shape(df: DataFrame, grafico: Column, cols: dict[str, Column]) -> DataFrame:
    out = []
    for name, dtype in REPORT_COLUMNS.items():
        if name == "grafico":
            c = grafico
        elif name in ("outlier_lower", "outlier_upper"):
            c = F.col(name)
        else:
            c = cols.get(name, F.lit(None))
        out.append(c.cast(dtype).alias(name))
    return df.select(*out)


def iqr_outliers(df: DataFrame, value: str, keys: list[str] | None = None, min_group_size: int = 0) -> DataFrame:
    """Interquartile check of a report table, whose groups are small by construction."""
    return _iqr_outliers(df, value, keys, min_group_size=min_group_size, bounded_groups=True)


def _per_fund(fmt: str) -> Column:
    return F.replace(F.lit(fmt), F.lit("{fund}"), F.col("fund"))


def outlier_report(priced: DataFrame, order: list[str]) -> DataFrame:
    """All chart checks over the priced facts.

    The priced facts feed five report tables; callers should pass a
    materialised (checkpointed) table so it is built once.
    """
    totals = reports.tier_totals(priced)
    composition = reports.fund_composition(priced)
    top_models = reports.model_drilldown(priced, order)
    ages = reports.age_distribution(reports.vehicle_profile(priced))
    top3 = reports.entry_type_top3(reports.entry_type_spend(priced))

    parts = [
        _shape(iqr_outliers(totals, "n_rows"), F.lit(TIER_PIE),
               {"bracket_name": F.col("tier"), "count": F.col("n_rows")}),
        _shape(iqr_outliers(composition, "n_rows", ["fund", "tier"], min_group_size=MIN_GROUP_ROWS),
               _per_fund(FUND_COUNTS),
               {"month": F.col("month"), "equip_val_bucket": F.col("tier"), "count": F.col("n_rows")}),
        _shape(iqr_outliers(composition, "pct", ["fund", "tier"], min_group_size=MIN_GROUP_ROWS),
               _per_fund(FUND_SHARES),
               {"month": F.col("month"), "equip_val_bucket": F.col("tier"), "pct": F.col("pct")}),
        _shape(iqr_outliers(top_models, "pct", ["fund"]), _per_fund(FUND_TOP_MODELS),
               {"marca_modelo": F.col("brand_model"), "pct": F.col("pct"), "count": F.col("n_plates")}),
        _shape(iqr_outliers(ages, "n_plates"), F.lit(AGE_DISTRIBUTION),
               {"age_bucket": F.col("age_bucket"), "count": F.col("n_plates")}),
        _shape(iqr_outliers(top3, "pct", ["age_bucket"], min_group_size=MIN_GROUP_ROWS), F.lit(ENTRY_TYPES_BY_AGE),
               {"age_bucket": F.col("age_bucket"), "entry_type": F.col("entry_type"), "pct": F.col("pct")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
