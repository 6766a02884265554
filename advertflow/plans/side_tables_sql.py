"""Reference SQL (DuckDB dialect) for the wage and inflation tables."""

from __future__ import annotations

from advertflow.config import WAGE_REGIONS

_REGIONS = ", ".join(f"'{r}'" for r in WAGE_REGIONS)

CLEAN_LABELS_SQL = """SELECT replace(Kraj, '_', ' ') AS Region, sledovane_obdobi_mesicni_mzda AS AvrSalary,
    substr(rok, 5, 4) AS Year FROM wage_stats"""
FILTER_ALLOWLIST_SQL = f"SELECT * FROM wage_stats WHERE Kraj IN ({_REGIONS})"
SALARY_TABLE_SQL = f"""SELECT replace(Kraj, '_', ' ') AS Region, sledovane_obdobi_mesicni_mzda AS AvrSalary,
    substr(rok, 5, 4) AS Year FROM wage_stats WHERE Kraj IN ({_REGIONS})"""
INFLATION_TABLE_SQL = """SELECT CAST(strptime(Date, '%Y-%m-%d') AS DATE) AS Date, Year, Month, Inflation, InflationIndex
FROM inflation_rates ORDER BY Date"""
