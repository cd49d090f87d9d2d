"""Assemble the reference SQL of a dataset into one self-contained DuckDB query.

Each dataset's SQL is a constant beside its DataFrame code and may read the
raw tables or the datasets defined before it; ``statement(name)`` prefixes the
definitions it needs as common table expressions.
"""

from __future__ import annotations

from starhouse.plans import checks, gold, history, matching, reports, silver

# Datasets that later SQL may read, in dependency order.
VIEWS: dict[str, str] = {
    "silver_customers": silver.SILVER_CUSTOMERS_SQL,
    "silver_products": silver.SILVER_PRODUCTS_SQL,
    "silver_sales": silver.SILVER_SALES_SQL,
    "silver_demographics": silver.SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": silver.SILVER_LOCATIONS_SQL,
    "silver_categories": silver.SILVER_CATEGORIES_SQL,
    "dim_customers": gold.DIM_CUSTOMERS_SQL,
    "dim_products": gold.DIM_PRODUCTS_SQL,
    "fact_sales": gold.FACT_SALES_SQL,
    "flat_sales": gold.FLAT_SALES_SQL,
    "sales_summary": gold.SALES_SUMMARY_SQL,
}

# Checks are views too: the quality report counts their rows.
VIEWS.update(checks.REFERENCE_SQL)
VIEWS["quality_report"] = checks.QUALITY_REPORT_SQL

VIEWS.update(reports.REFERENCE_VIEWS)

QUERIES: dict[str, str] = {**reports.REFERENCE_SQL, **history.REFERENCE_SQL, **matching.REFERENCE_SQL}


def statement(name: str) -> str:
    """One DuckDB statement computing ``name`` from the raw tables."""
    own = VIEWS.get(name) or QUERIES[name]
    deps = []
    for view, sql in VIEWS.items():
        if view == name:
            break
        deps.append(f"{view} AS ({sql.strip()})")
    head = ("WITH " + ",\n".join(deps) + "\n") if deps else ""
    return f"{head}SELECT * FROM ({own.strip()}) AS result"
