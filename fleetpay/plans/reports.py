"""Report runs: an ordered suite of sections evaluated on one pinned input.

A run first materializes the shared payment star once (all card, vend and
unit columns) under the session's checkpoint folder and points the mirror at
it, so every section reads the same rows and the big joins run once instead
of once per section.  Each section is written as Parquet under the run folder
while its rows are counted (``DataFrame.observe``); a failing section is
recorded with its error and the run goes on.  The run returns the manifest.

Sections are independent reads of the pinned star, so up to ``parallel`` of
them are submitted as concurrent Spark jobs; the cluster runs their stages
side by side instead of idling while one section finishes its last tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpay.operators import growth, kpi, loss, fleet, org, outage, reconcile, mistap, profile
from fleetpay.plans import base as B
from fleetpay.sources.mirror import Mirror

Section = Callable[[Mirror], DataFrame]

MANIFEST = T.StructType([
    T.StructField("section", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType()),
])


def pin_inputs(m: Mirror, name: str = "star") -> Mirror:
    """Fix the input of all sections: list the files of every table now, so that
    later arrivals are not seen, and materialize the full payment star once."""
    m.open_all()
    if m.fact is None:
        m.fact = m.pin(B.full_star(m), name)
    return m


def _write_section(m: Mirror, name: str, build: Section, out: str) -> tuple[str, int | None, str]:
    try:
        obs = Observation()
        df = build(m)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("error").parquet(os.path.join(out, name))
        return name, int(obs.get["rows"]), "ok"
    except Exception as e:  # the section is reported as failed, the run goes on
        return name, None, f"failed: {type(e).__name__}: {e}"


def run_report(m: Mirror, sections: dict[str, Section], out: str, pin: bool = True,
               parallel: int = 4) -> DataFrame:
    """Evaluate ``sections`` on one pinned input, up to ``parallel`` at a time;
    write each under ``out``.  The manifest lists the sections in their order."""
    pin_inputs(m) if pin else m.open_all()
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_write_section, m, name, build, out) for name, build in sections.items()]
        entries = [f.result() for f in futures]
    manifest = m.spark.createDataFrame(entries, MANIFEST)
    manifest.coalesce(1).write.mode("error").parquet(os.path.join(out, "manifest"))
    return m.spark.read.parquet(os.path.join(out, "manifest"))


GROWTH = {
    "daily_bounds": growth.daily_bounds, "daily_trend": growth.daily_trend,
    "month_daily_detail": growth.month_daily_detail, "mom_equal_span": growth.mom_equal_span,
    "monthly_growth": growth.monthly_growth, "weekly_growth": growth.weekly_growth,
    "weekday_profile": growth.weekday_profile, "growth_new_vs_retained": growth.growth_new_vs_retained,
    "org_growth_delta": growth.org_growth_delta, "terminal_growth_contrib": growth.terminal_growth_contrib,
    "launch_cohort": growth.launch_cohort, "cash_share_monthly": growth.cash_share_monthly,
    "hour_profile_week": growth.hour_profile_week, "fallen_terminals": growth.fallen_terminals,
    "outlier_days": growth.outlier_days, "stuck_on_head": growth.stuck_on_head,
    "net_errors_daily": growth.net_errors_daily, "net_errors_terminal": growth.net_errors_terminal,
}

KPI = {
    "kpi_summary": kpi.kpi_summary, "kpi_monthly": kpi.kpi_monthly, "pay_type_mix": kpi.pay_type_mix,
    "declines_monthly": kpi.declines_monthly, "decline_codes": kpi.decline_codes,
    "org_revenue": kpi.org_revenue, "city_revenue": kpi.city_revenue, "terminal_top": kpi.terminal_top,
    "silent_units_30d": kpi.silent_units_30d, "product_top": kpi.product_top, "card_mix": kpi.card_mix,
    "entry_mode_mix": kpi.entry_mode_mix, "check_buckets": kpi.check_buckets,
    "hour_profile": kpi.hour_profile, "dow_profile": kpi.dow_profile, "vend_outcomes": kpi.vend_outcomes,
    "durations": kpi.durations, "fleet_counts": kpi.fleet_counts,
}

DRILLDOWN = {
    "loss_by_terminal": loss.loss_by_terminal, "tech_by_terminal": loss.tech_by_terminal,
    "tech_zones": loss.tech_zones, "incident_by_org": loss.incident_by_org,
    "codes_monthly": loss.codes_monthly, "incident_unit_reach": loss.incident_unit_reach,
    "unlaunched_by_org": fleet.unlaunched_by_org, "unlaunched_last_seen": fleet.unlaunched_last_seen,
    "unlaunched_sample": fleet.unlaunched_sample, "vend_time_by_zone": loss.vend_time_by_zone,
    "launch_cohort_any": loss.launch_cohort_any, "revenue_per_unit_monthly": loss.revenue_per_unit_monthly,
    "online_unsold": fleet.online_unsold, "tech_by_org": loss.tech_by_org, "ce_by_terminal": loss.ce_by_terminal,
    "ce_org_pivot": loss.ce_org_pivot, "tech_weekly": loss.tech_weekly,
    "unlaunched_link_x_addr": fleet.unlaunched_link_x_addr, "launch_candidates": fleet.launch_candidates,
    "empty_code_signature": loss.empty_code_signature, "decline_excl_org": loss.decline_excl_org,
    "empty_code_share": loss.empty_code_share, "empty_code_total": loss.empty_code_total, "unsold_by_address": fleet.unsold_by_address,
    "units_per_address": fleet.units_per_address, "empty_code_by_org": loss.empty_code_by_org,
    "deployment_activity": loss.deployment_activity, "address_completeness": loss.address_completeness,
    "daily_no_address": loss.daily_no_address, "stopped_terminals": loss.stopped_terminals,
}

ORG = {
    "org_monthly": org.org_monthly, "org_error_types": org.org_error_types,
    "org_error_trend": org.org_error_trend, "org_top5": org.org_top5, "org_top5_monthly": org.org_top5_monthly,
    "org_terminals": org.org_terminals, "revenue_concentration": org.revenue_concentration,
    "org_pay_mix": org.org_pay_mix, "fleet_lifecycle": org.fleet_lifecycle, "org_hours": org.org_hours,
    "org_weekdays": org.org_weekdays, "org_check_buckets": org.org_check_buckets, "org_cards": org.org_cards,
    "org_products": org.org_products, "best_worst_days": org.best_worst_days,
    "service_speed": org.service_speed, "per_terminal_day": org.per_terminal_day,
    "terminal_health": org.terminal_health, "terminal_health_summary": org.terminal_health_summary,
    "terminal_health_list": org.terminal_health_list,
}

CE_DAY = {
    "ce_day_summary": outage.ce_day_summary, "ce_events": outage.ce_events,
    "ce_technical": outage.ce_technical, "ce_context": outage.ce_context,
    "ce_terminal_day": outage.ce_terminal_day, "ce_chronic_week": outage.ce_chronic_week,
}

RECONCILE = {
    "snapshot_freshness": reconcile.snapshot_freshness, "reconcile_monthly": reconcile.reconcile_monthly,
    "reconcile_org": reconcile.reconcile_org, "reconcile_terminal": reconcile.reconcile_terminal,
    "after_snapshot_weekly": reconcile.after_snapshot_weekly, "after_snapshot_org": reconcile.after_snapshot_org,
    "after_snapshot_terminal": reconcile.after_snapshot_terminal,
    "reconcile_one_org": reconcile.reconcile_one_org, "org_terminal_ce_pivot": reconcile.org_terminal_ce_pivot,
}

VENUE = {
    "venue_perimeter": mistap.venue_perimeter, "venue_terminals": mistap.venue_terminals,
    "tap_signature": mistap.tap_signature, "taps_monthly": mistap.taps_monthly,
    "paid_after_mistap": mistap.paid_after_mistap, "taps_by_terminal": mistap.taps_by_terminal,
    "taps_by_hour": mistap.taps_by_hour, "taps_by_weekday": mistap.taps_by_weekday,
    "tap_peak_days": mistap.tap_peak_days, "taps_per_terminal_day": mistap.taps_per_terminal_day,
    "guest_tries": mistap.guest_tries,
}

TABLE_PROFILE = {
    "profile_rowcount": profile.profile_rowcount, "profile_time_range": profile.profile_time_range,
    "profile_value_counts": profile.profile_value_counts, "profile_monthly_sum": profile.profile_monthly_sum,
    "profile_sample": profile.profile_sample, "orphan_check": profile.orphan_check,
}


def ce_day_sections(day: str | None = None, window_min: int = 10) -> dict[str, Section]:
    """The outage sections bound to one day and context window."""
    return {
        "ce_day_summary": lambda m: outage.ce_day_summary(m, day),
        "ce_events": lambda m: outage.ce_events(m, day),
        "ce_technical": lambda m: outage.ce_technical(m, day),
        "ce_context": lambda m: outage.ce_context(m, day, window_min),
        "ce_terminal_day": lambda m: outage.ce_terminal_day(m, day),
        "ce_chronic_week": lambda m: outage.ce_chronic_week(m, day),
    }


def org_sections(name: str = org.ORG, months: int = org.MONTHS) -> dict[str, Section]:
    """The organization sections bound to one organization and window."""
    return {key: (lambda f: (lambda m: f(m, name, months)))(fn) for key, fn in ORG.items()}


def venue_sections(venue: str = mistap.VENUE) -> dict[str, Section]:
    return {key: (lambda f: (lambda m: f(m, venue)))(fn) for key, fn in VENUE.items()}
