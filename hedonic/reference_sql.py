"""Reference SQL (DuckDB dialect) stating what several queries return.

Each query's SQL lives in a ``.sql`` file beside the module that computes it,
named after the query; names in braces, such as ``{current_sales}``, stand for shared
fragments or for the SQL of another query. The SQL
reads the input tables by name and is used to check the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

FRAGMENTS = {
    "current_sales": ("hedonic.sources", "current_sales"),
    "base": ("hedonic.operators", "base_rows"),
    "storey_band": ("hedonic.operators", "storey_band"),
    "training_levels": ("hedonic.models", "training_levels"),
    "km": ("hedonic.operators", "km"),
    "flats_by_month": ("hedonic.operators", "flats_by_month"),
    "number": ("hedonic.operators", "number"),
}

QUERIES = {
    "ingest_flat_sales": "hedonic.sources",
    "base_features": "hedonic.operators",
    "storey_bands": "hedonic.operators",
    "ingest_workbook_series": "hedonic.operators",
    "period_enrich": "hedonic.operators",
    "market_enrich": "hedonic.operators",
    "cohort_pivot": "hedonic.operators",
    "demographic_enrich": "hedonic.operators",
    "area_total_lookup": "hedonic.operators",
    "coverage_audit": "hedonic.operators",
    "duplicate_keys": "hedonic.operators",
    "supply_pivot": "hedonic.operators",
    "patch_cells": "hedonic.operators",
    "rating_bins": "hedonic.operators",
    "rating_tags": "hedonic.operators",
    "consolidate_stations": "hedonic.operators",
    "feature_dictionary": "hedonic.operators",
    "select_landmarks": "hedonic.operators",
    "commercial_features": "hedonic.operators",
    "food_centre_features": "hedonic.operators",
    "mall_features": "hedonic.operators",
    "school_features": "hedonic.operators",
    "transit_features": "hedonic.operators",
    "nearest_amenity": "hedonic.operators",
    "nearest_station_as_of": "hedonic.operators",
    "nearest_place_by_category": "hedonic.operators",
    "landmark_distances": "hedonic.operators",
    "attach_actuals": "hedonic.operators",
    "rmse_report": "hedonic.operators",
    "row_errors": "hedonic.operators",
    "align_predictions": "hedonic.operators",
    "union_predictions": "hedonic.operators",
    "intersect_segments": "hedonic.operators",
    "ablation_compare": "hedonic.operators",
    "segment_override": "hedonic.operators",
    "priority_blend": "hedonic.operators",
    "parse_run_records": "hedonic.operators",
    "run_ledger": "hedonic.operators",
    "value_frequencies": "hedonic.operators",
    "period_trend": "hedonic.operators",
    "box_stats": "hedonic.operators",
    "iqr_outlier_filter": "hedonic.operators",
    "extreme_rows": "hedonic.operators",
    "head_rows": "hedonic.operators",
    "binned_stats": "hedonic.operators",
    "column_profile": "hedonic.operators",
    "domain_summary": "hedonic.operators",
    "missing_levels": "hedonic.operators",
    "top_n_by_ratio": "hedonic.operators",
    "segment_errors": "hedonic.operators",
    "valuation_ranges": "hedonic.operators",
    "published_price_check": "hedonic.operators",
    "sale_version_history": "hedonic.sources",
    "category_index": "hedonic.models",
    "one_hot": "hedonic.models",
    "align_encoding": "hedonic.models",
    "minmax_scale": "hedonic.models",
}


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def query_sql(name: str) -> str:
    """The SQL of one query, with the fragments and other queries that it names in braces spliced in."""

    def splice(found: re.Match) -> str:
        part = found[1]
        return fill(_read(*FRAGMENTS[part]) if part in FRAGMENTS else _read(QUERIES[part], part)).strip()

    def fill(text: str) -> str:
        return re.sub(r"\{([a-z_]+)\}", splice, text)

    return fill(_read(QUERIES[name], name))


def all_queries() -> dict[str, str]:
    return {name: query_sql(name) for name in QUERIES}
