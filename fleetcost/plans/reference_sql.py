"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<name>.sql`` file holds one SELECT over the input tables (as
views under their table names) and over other files it names on a
``-- uses:`` line.  ``reference_sql(name)`` inlines those as CTEs so every
statement runs on its own.  The statements restate the report's rules
line by line (per-line backfill and registry fill, correlated first-match
tiers), independently of how the Spark jobs compute them, which makes them
a check on the jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from fleetcost.functions.text import NUMERIC_PATTERN, WHITE_SPACE

SQL_DIR = Path(__file__).with_name("sql")

# Placeholders shared by the files: white space, its trim pattern, a number.
TOKENS = {
    "{TRIM}": f"^{WHITE_SPACE}+|{WHITE_SPACE}+$",
    "{WS}": WHITE_SPACE,
    "{NUM}": NUMERIC_PATTERN,
}

# Jobs with a reference statement, by job name.
REFERENCE_QUERIES = [
    "ledger_clean", "ledger_backfill_values", "ledger_validation", "ledger_facts", "value_source_audit",
    "month_order", "registry_discovery", "registry_conform", "registry_values", "registry_years",
    "registry_lookup", "registry_source_status", "registry_value_conflicts", "registry_reconciliation",
    "plate_normalize", "equipment_type_normalize", "month_sort_key", "billing_year", "brand_model",
    "brl_number_parse", "tariff_validation", "tier_assignment", "reprice_facts", "tier_totals",
    "monthly_tier_totals", "tier_share", "tariff_comparison", "revenue_summary", "monthly_revenue_impact",
    "fund_revenue_impact", "detail_table", "facet_values", "filter_in_values", "filter_not_in_values",
    "filter_contains_values", "apply_filter_sets", "filter_set_summary", "fund_composition", "report_labels",
    "model_drilldown", "model_drilldown_monthly", "drilldown_options", "vehicle_profile", "age_kpis",
    "age_distribution", "entry_type_spend", "entry_type_top3", "monthly_invoices", "invoice_amounts",
    "fact_payment_outliers", "fact_payment_outliers_grouped", "facts_upsert", "registry_lookup_refresh",
    "priced_export", "charge_development", "fleet_age_report", "invoice_reconciliation", "tariff_break_even",
    "tariff_design", "registry_source_history", "plate_typo_matches", "detail_labels",
]


@cache
def _load(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        elif not line.startswith("--"):
            body.append(line)
    sql = "\n".join(body).strip().rstrip(";")
    for token, value in TOKENS.items():
        sql = sql.replace(token, value)
    return uses, sql


def _ordered(name: str, seen: list[str]) -> None:
    for dep in _load(name)[0]:
        if dep not in seen:
            _ordered(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """One DuckDB statement for ``name`` with its dependencies as CTEs."""
    deps: list[str] = []
    _ordered(name, deps)
    body = _load(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_load(d)[1]}\n)" for d in deps)
    if body.lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n)"
    return f"WITH {ctes}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in REFERENCE_QUERIES}
