"""Registry of the jobs and reports that can be run by name. Each takes a SparkSession and an input folder."""

from rooftally.history.current import current_listings, listings_harmonised
from rooftally.history.prices import price_history, price_reductions, run_changes
from rooftally.history.sketches import (
    approx_distinct_listings,
    approx_price_quantiles,
    approx_top_agents,
)
from rooftally.homes.clusters import home_clusters, home_master, portal_overlap
from rooftally.homes.matching import cross_portal_matches
from rooftally.homes.registry import homes_refresh
from rooftally.homes.relisting import relisted_homes
from rooftally.jobs.archive import archive_additions
from rooftally.jobs.backfill import portal_c_backfill
from rooftally.jobs.daily import daily_run, daily_run_restart
from rooftally.jobs.ingest import capture_loads, captures_ingest
from rooftally.jobs.run import (
    listings_csv_export,
    listings_dedup,
    listings_unified,
    portal_a_listings,
    portal_b_listings,
    portal_c_listings,
    recent_listings_24h,
    rows_by_source,
)
from rooftally.jobs.upsert import listings_upsert
from rooftally.market.agents import agent_market_share, agent_scorecard
from rooftally.market.districts import inferred_districts
from rooftally.market.maps import listing_hotspots, map_grid, nearby_comparables
from rooftally.market.price_index import adjusted_price_index
from rooftally.market.prices import (
    amenity_premiums,
    district_price_stats,
    market_cube,
    price_outliers,
    price_per_square_foot,
    rental_yields,
)
from rooftally.market.saved_searches import saved_search_alerts
from rooftally.market.supply import new_supply_trend
from rooftally.models.asking_price import asking_price_model
from rooftally.models.missing_fields import bedrooms_model, subtype_model
from rooftally.models.price_cuts import price_cut_model
from rooftally.models.same_home import same_home_model
from rooftally.models.segments import district_segments
from rooftally.models.themes import (
    description_themes,
    theme_premiums,
    theme_quality,
    theme_terms,
)
from rooftally.plans.areas import area_lists, areas_after_exclusions, sheet_faults
from rooftally.plans.frontier import resume_frontier, search_frontier
from rooftally.plans.links import (
    portal_c_links,
    portal_c_lost_links,
    portal_c_new_links,
)
from rooftally.plans.paging import (
    portal_a_page_plan,
    portal_a_pages_until_error,
    portal_a_result_counts,
    portal_b_pages_until_empty,
)
from rooftally.portals.audit import (
    first_visible_dates,
    portal_b_prices,
    portal_b_rooms,
    portal_c_descriptions,
    portal_c_prices,
)
from rooftally.portals.pages import latest_captures, page_status
from rooftally.quality.coverage import area_groups, area_yield, search_overlap
from rooftally.quality.drift import (
    detail_page_changes,
    field_completeness,
    payload_key_drift,
)
from rooftally.quality.fetches import fetch_outages, fetch_retries
from rooftally.quality.gate import run_quality_gate
from rooftally.quality.logs import log_errors, log_run_durations
from rooftally.quality.reconciliation import run_reconciliation
from rooftally.quality.rejects import (
    detail_rejects,
    portal_c_missing_details,
    quarantine_by_class,
    search_entry_rejects,
)
from rooftally.quality.searches import (
    pages_by_search,
    portal_a_shortfalls,
    portal_b_total_results,
)
from rooftally.streaming.captures import capture_dedup_stream, listings_stream
from rooftally.streaming.landing import landing_to_listings_stream, listing_changes
from rooftally.streaming.links import link_backlog, link_detail_stream
from rooftally.streaming.listings import current_listings_stream
from rooftally.streaming.monitoring import crawl_sessions_stream, fetch_health_stream
from rooftally.streaming.price_alerts import price_alert_log, price_alerts_stream
from rooftally.streaming.requests import request_changes, resume_frontier_stream
from rooftally.streaming.source_counts import rows_by_source_stream

JOB_GROUPS = {
    "jobs": (
        listings_unified,
        portal_a_listings,
        portal_b_listings,
        portal_c_listings,
        listings_csv_export,
        captures_ingest,
        capture_loads,
        daily_run,
        daily_run_restart,
        listings_upsert,
        archive_additions,
        portal_c_backfill,
        listings_dedup,
        recent_listings_24h,
        rows_by_source,
    ),
    "plans": (
        portal_c_links,
        area_lists,
        search_frontier,
        areas_after_exclusions,
        sheet_faults,
        portal_a_result_counts,
        portal_a_page_plan,
        portal_a_pages_until_error,
        portal_b_pages_until_empty,
        resume_frontier,
        portal_c_new_links,
        portal_c_lost_links,
    ),
    "portals": (
        latest_captures,
        page_status,
        portal_b_prices,
        portal_b_rooms,
        portal_c_prices,
        portal_c_descriptions,
        first_visible_dates,
    ),
    "quality": (
        portal_c_missing_details,
        search_entry_rejects,
        detail_rejects,
        quarantine_by_class,
        run_reconciliation,
        run_quality_gate,
        pages_by_search,
        portal_a_shortfalls,
        portal_b_total_results,
        payload_key_drift,
        field_completeness,
        fetch_outages,
        fetch_retries,
        log_errors,
        log_run_durations,
        search_overlap,
        area_yield,
        detail_page_changes,
        area_groups,
    ),
    "history": (
        current_listings,
        listings_harmonised,
        price_history,
        price_reductions,
        run_changes,
        approx_distinct_listings,
        approx_price_quantiles,
        approx_top_agents,
    ),
    "homes": (
        cross_portal_matches,
        relisted_homes,
        home_master,
        portal_overlap,
        home_clusters,
        homes_refresh,
    ),
    "market": (
        price_outliers,
        district_price_stats,
        price_per_square_foot,
        rental_yields,
        market_cube,
        agent_market_share,
        agent_scorecard,
        new_supply_trend,
        nearby_comparables,
        inferred_districts,
        map_grid,
        amenity_premiums,
        listing_hotspots,
        adjusted_price_index,
        saved_search_alerts,
    ),
    "streaming": (
        listings_stream,
        landing_to_listings_stream,
        listing_changes,
        rows_by_source_stream,
        resume_frontier_stream,
        request_changes,
        capture_dedup_stream,
        fetch_health_stream,
        link_detail_stream,
        link_backlog,
        current_listings_stream,
        price_alerts_stream,
        price_alert_log,
        crawl_sessions_stream,
    ),
    "models": (
        asking_price_model,
        subtype_model,
        bedrooms_model,
        same_home_model,
        price_cut_model,
        district_segments,
        description_themes,
        theme_terms,
        theme_quality,
        theme_premiums,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
