"""Registry of the jobs that read a lake or an archive and return a DataFrame, keyed by CLI name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from snaplake.analytics import (
    alternatives,
    materials,
    prices,
    similar_bills,
    spend,
    suppliers,
)
from snaplake.history import bills, components, quotes
from snaplake.models import (
    component_size,
    quote_cost,
    supplier_pricing,
    supplier_suggestions,
)
from snaplake.plans import (
    backfill,
    changed_assemblies,
    corrections,
    csv_export,
    dashboard,
    drift,
    exports,
    loading,
    maintenance,
    serving,
)
from snaplake.quality import (
    columns,
    landing,
    links,
    load_log,
    loads,
    reconciliation,
    sketches,
    slots,
)
from snaplake.streaming import ingest, quote_feeds, quote_watch, snapshots

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        drift.load_with_schema_drift,
        loading.reload_day_replace,
        loading.price_quote_view,
        loading.bills_of_materials_view,
        loading.comp_boss_view,
        maintenance.expire_and_compact_lake,
        corrections.quotes_before_last_load,
        serving.bill_of_materials_unpivot,
        serving.nested_materials,
        serving.quotes_with_components,
        serving.slot_component_lookup,
        exports.sorted_serving_export,
        exports.quote_component_lines,
        csv_export.export_csv_extracts,
        dashboard.dashboard_report,
        backfill.backfill_serving_days,
        changed_assemblies.refresh_changed_assemblies,
        components.upsert_component_master,
        components.component_history,
        quotes.merge_quote_book,
        quotes.quote_snapshot_diff,
        quotes.quote_churn,
        bills.bill_changes,
        bills.component_substitutions,
        bills.quotes_with_bill_as_of,
        landing.infer_landing_schemas,
        landing.quarantine_landing_lines,
        loads.source_freshness,
        loads.lake_load_audit,
        load_log.lake_load_log,
        columns.column_profile,
        columns.typed_components,
        links.duplicate_keys,
        links.broken_references,
        links.id_repairs,
        links.quote_coverage,
        reconciliation.reconcile_serving,
        slots.bill_slot_faults,
        slots.repack_bills,
        sketches.approx_distinct_keys,
        sketches.approx_cost_quantiles,
        sketches.heavy_join_keys,
        prices.price_ladders,
        prices.cheapest_supplier,
        prices.price_at_annual_usage,
        prices.requote_price_changes,
        prices.cost_outliers,
        suppliers.supplier_scorecard,
        suppliers.monthly_cost_trend,
        suppliers.supplier_switching_cost,
        suppliers.dashboard_sample,
        spend.assembly_spend_ranking,
        spend.cost_by_component_type,
        materials.component_where_used,
        materials.assembly_weight,
        materials.component_demand,
        alternatives.component_alternatives,
        similar_bills.identical_bills,
        similar_bills.component_kits,
        similar_bills.assembly_families,
        similar_bills.nearest_quoted_assembly,
        supplier_pricing.supplier_price_index,
        supplier_pricing.fit_price_curves,
        quote_cost.predict_quote_cost,
        component_size.impute_component_weight,
        component_size.cluster_components,
        supplier_suggestions.recommend_suppliers,
        ingest.stream_landing_bill_slots,
        snapshots.stream_latest_snapshot,
        snapshots.stream_serving_refresh,
        quote_feeds.stream_new_quotes,
        quote_feeds.stream_quotes_with_components,
        quote_watch.stream_quotes_missing_bills,
        quote_watch.stream_supplier_weeks,
        quote_watch.stream_price_changes,
    )
}
