"""Fleet cost-sharing analytics on Spark.

Cleans the monthly billing ledger of a truck fleet, fills vehicle values
and years from spreadsheet registries, rolls charges up to one row per
billing month and plate, reprices them against value-tier tariffs and
builds the revenue, fund, drill-down, fleet-age and outlier reports.
"""

__version__ = "0.1.0"
