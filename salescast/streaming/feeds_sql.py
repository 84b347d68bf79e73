"""DuckDB reference queries for the raw sales and correction streams' results after all input is processed."""

from salescast.plans.cleaning_sql import CLEAN_FIGURES
from salescast.plans.maintenance_sql import LATEST_CHANGES

CLEAN_ROWS = f"SELECT make, body_type, year_month, units_sold FROM ({CLEAN_FIGURES})"

CURRENT_CORRECTIONS = LATEST_CHANGES
