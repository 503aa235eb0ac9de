"""Job entry points: every report as a function of ``(spark, path)``.

``path`` is the folder holding the mirror tables (``<path>/<table>.parquet``).
Each job opens the tables with their declared schemas and returns the report
DataFrame with the default
parameters; call the functions in
``fleetpay.operators`` directly to pass other parameters or a pinned mirror.
Jobs that write (ingest, fact build, snapshots, exports, report runs) write
under a new folder inside the session's ``spark.checkpoint.dir``.  Jobs that
continue earlier work (upsert, streams, snapshot store) keep a fixed folder
there for each input.
"""

from __future__ import annotations

import functools
import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetpay.operators import (export, fleet, growth, ingest, kpi, loss, mistap, org, outage, profile,
                                published, purchases, reconcile, restock, rollup)
from fleetpay.plans import reports
from fleetpay.session import tune
from fleetpay.sources.mirror import Mirror, checkpoint_dir
from fleetpay.streaming import ingest as streaming


def open_mirror(spark: SparkSession, path: str) -> Mirror:
    """Open the mirror at ``path`` with the session settings the reports rely on."""
    return Mirror.read(tune(spark), path)


def _job(op: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    @functools.wraps(op)
    def run(spark: SparkSession, path: str) -> DataFrame:
        return op(open_mirror(spark, path))
    return run


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def state_folder(spark: SparkSession, name: str, path: str) -> str:
    """The folder in which a job keeps its state for the input ``path`` between runs."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{hashlib.sha256(path.encode()).hexdigest()[:16]}")


# kpi
kpi_summary = _job(kpi.kpi_summary)
data_bounds = _job(kpi.data_bounds)
kpi_monthly = _job(kpi.kpi_monthly)
pay_type_mix = _job(kpi.pay_type_mix)
declines_monthly = _job(kpi.declines_monthly)
decline_codes = _job(kpi.decline_codes)
org_revenue = _job(kpi.org_revenue)
city_revenue = _job(kpi.city_revenue)
terminal_top = _job(kpi.terminal_top)
silent_units_30d = _job(kpi.silent_units_30d)
product_top = _job(kpi.product_top)
card_mix = _job(kpi.card_mix)
entry_mode_mix = _job(kpi.entry_mode_mix)
check_buckets = _job(kpi.check_buckets)
hour_profile = _job(kpi.hour_profile)
dow_profile = _job(kpi.dow_profile)
vend_outcomes = _job(kpi.vend_outcomes)
durations = _job(kpi.durations)
fleet_counts = _job(kpi.fleet_counts)

# growth
daily_bounds = _job(growth.daily_bounds)
daily_trend = _job(growth.daily_trend)
month_daily_detail = _job(growth.month_daily_detail)
mom_equal_span = _job(growth.mom_equal_span)
monthly_growth = _job(growth.monthly_growth)
weekly_growth = _job(growth.weekly_growth)
weekday_profile = _job(growth.weekday_profile)
growth_new_vs_retained = _job(growth.growth_new_vs_retained)
org_growth_delta = _job(growth.org_growth_delta)
terminal_growth_contrib = _job(growth.terminal_growth_contrib)
launch_cohort = _job(growth.launch_cohort)
cash_share_monthly = _job(growth.cash_share_monthly)
hour_profile_week = _job(growth.hour_profile_week)
fallen_terminals = _job(growth.fallen_terminals)
outlier_days = _job(growth.outlier_days)
stuck_on_head = _job(growth.stuck_on_head)
net_errors_daily = _job(growth.net_errors_daily)
net_errors_terminal = _job(growth.net_errors_terminal)

# loss
loss_by_terminal = _job(loss.loss_by_terminal)
tech_by_terminal = _job(loss.tech_by_terminal)
tech_zones = _job(loss.tech_zones)
vend_time_by_zone = _job(loss.vend_time_by_zone)
incident_by_org = _job(loss.incident_by_org)
incident_unit_reach = _job(loss.incident_unit_reach)
codes_monthly = _job(loss.codes_monthly)
tech_by_org = _job(loss.tech_by_org)
ce_by_terminal = _job(loss.ce_by_terminal)
ce_org_pivot = _job(loss.ce_org_pivot)
tech_weekly = _job(loss.tech_weekly)
empty_code_signature = _job(loss.empty_code_signature)
decline_excl_org = _job(loss.decline_excl_org)
empty_code_share = _job(loss.empty_code_share)
empty_code_total = _job(loss.empty_code_total)
empty_code_by_org = _job(loss.empty_code_by_org)
launch_cohort_any = _job(loss.launch_cohort_any)
revenue_per_unit_monthly = _job(loss.revenue_per_unit_monthly)
deployment_activity = _job(loss.deployment_activity)
daily_no_address = _job(loss.daily_no_address)
address_completeness = _job(loss.address_completeness)
stopped_terminals = _job(loss.stopped_terminals)

# fleet
unlaunched_by_org = _job(fleet.unlaunched_by_org)
unlaunched_last_seen = _job(fleet.unlaunched_last_seen)
unlaunched_sample = _job(fleet.unlaunched_sample)
online_unsold = _job(fleet.online_unsold)
unlaunched_link_x_addr = _job(fleet.unlaunched_link_x_addr)
launch_candidates = _job(fleet.launch_candidates)
unsold_by_address = _job(fleet.unsold_by_address)
units_per_address = _job(fleet.units_per_address)
bulk_stop_dates = _job(fleet.bulk_stop_dates)

# org
org_monthly = _job(org.org_monthly)
org_error_types = _job(org.org_error_types)
org_error_trend = _job(org.org_error_trend)
org_terminals = _job(org.org_terminals)
org_top5 = _job(org.org_top5)
org_top5_monthly = _job(org.org_top5_monthly)
revenue_concentration = _job(org.revenue_concentration)
org_pay_mix = _job(org.org_pay_mix)
fleet_lifecycle = _job(org.fleet_lifecycle)
org_hours = _job(org.org_hours)
org_weekdays = _job(org.org_weekdays)
org_check_buckets = _job(org.org_check_buckets)
org_cards = _job(org.org_cards)
org_products = _job(org.org_products)
best_worst_days = _job(org.best_worst_days)
service_speed = _job(org.service_speed)
per_terminal_day = _job(org.per_terminal_day)
terminal_health = _job(org.terminal_health)
terminal_health_summary = _job(org.terminal_health_summary)
terminal_health_list = _job(org.terminal_health_list)

# outage
ce_day_summary = _job(outage.ce_day_summary)
ce_events = _job(outage.ce_events)
ce_technical = _job(outage.ce_technical)
ce_context = _job(outage.ce_context)
ce_terminal_day = _job(outage.ce_terminal_day)
ce_chronic_week = _job(outage.ce_chronic_week)

# reconcile
reconcile_monthly = _job(reconcile.reconcile_monthly)
reconcile_org = _job(reconcile.reconcile_org)
reconcile_terminal = _job(reconcile.reconcile_terminal)
snapshot_freshness = _job(reconcile.snapshot_freshness)
after_snapshot_weekly = _job(reconcile.after_snapshot_weekly)
after_snapshot_org = _job(reconcile.after_snapshot_org)
after_snapshot_terminal = _job(reconcile.after_snapshot_terminal)
reconcile_one_org = _job(reconcile.reconcile_one_org)
org_terminal_ce_pivot = _job(reconcile.org_terminal_ce_pivot)

# mistap
venue_perimeter = _job(mistap.venue_perimeter)
venue_terminals = _job(mistap.venue_terminals)
tap_signature = _job(mistap.tap_signature)
taps_monthly = _job(mistap.taps_monthly)
paid_after_mistap = _job(mistap.paid_after_mistap)
guest_tries = _job(mistap.guest_tries)
taps_by_terminal = _job(mistap.taps_by_terminal)
taps_by_hour = _job(mistap.taps_by_hour)
taps_by_weekday = _job(mistap.taps_by_weekday)
tap_peak_days = _job(mistap.tap_peak_days)
taps_per_terminal_day = _job(mistap.taps_per_terminal_day)

# export
export_unit_month = _job(export.export_unit_month)
export_org_month = _job(export.export_org_month)
export_declines = _job(export.export_declines)
export_hourly = _job(export.export_hourly)
export_products = _job(export.export_products)
export_modules = _job(export.export_modules)
export_module_details = _job(export.export_module_details)

# profile
profile_rowcount = _job(profile.profile_rowcount)
profile_time_range = _job(profile.profile_time_range)
profile_value_counts = _job(profile.profile_value_counts)
profile_monthly_sum = _job(profile.profile_monthly_sum)
profile_sample = _job(profile.profile_sample)
orphan_check = _job(profile.orphan_check)

# published
ce_share_of_total = _job(published.ce_share_of_total)
zero_error_orgs = _job(published.zero_error_orgs)
error_concentration = _job(published.error_concentration)
rate_excluding_terminal = _job(published.rate_excluding_terminal)
never_approved = _job(published.never_approved)
elevated_terminals = _job(published.elevated_terminals)
decline_with_without_mistaps = _job(published.decline_with_without_mistaps)
issuer_vs_technical = _job(published.issuer_vs_technical)
month_projection = _job(published.month_projection)
constant_cohort = _job(published.constant_cohort)
new_terminal_contribution = _job(published.new_terminal_contribution)
downtime_loss = _job(published.downtime_loss)
peak_window_share = _job(published.peak_window_share)
mean_median_ratio = _job(published.mean_median_ratio)
approx_median_check_monthly = _job(published.approx_median_check_monthly)
approx_active_terminals_daily = _job(published.approx_active_terminals_daily)

# purchases
lost_sales = _job(purchases.lost_sales)
refund_claims = _job(purchases.refund_claims)

ce_shared_or_local = _job(outage.ce_shared_or_local)
terminal_outages = _job(outage.terminal_outages)
replaced_terminals = _job(fleet.replaced_terminals)
field_service_list = _job(fleet.field_service_list)
active_terminals_rolling = _job(fleet.active_terminals_rolling)
owner_restatement = _job(org.owner_restatement)
late_revenue_monthly = _job(reconcile.late_revenue_monthly)
empty_code_all_time = _job(loss.empty_code_all_time)
restock_forecast = _job(restock.restock_forecast)

# writing jobs


def mirror_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Load the raw mirror into clean tables and return the load report."""
    return ingest.mirror_ingest(open_mirror(spark, path), run_folder(spark, "clean"))


def payment_fact_build(spark: SparkSession, path: str) -> DataFrame:
    """Write the month-partitioned payment fact and return it as written."""
    return ingest.payment_fact_build(open_mirror(spark, path), run_folder(spark, "payment-fact"))


def payments_upsert_sync(spark: SparkSession, path: str) -> DataFrame:
    """Merge the payments into a clean table by id in monthly sync batches."""
    return ingest.payments_upsert_sync(open_mirror(spark, path), state_folder(spark, "payments-clean", path))


def payments_stream_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Stream the payments into a de-duplicated table; return the table once
    the available input is consumed."""
    out = state_folder(spark, "payments-stream", path)
    q = streaming.payments_stream(spark, os.path.join(path, "payments.parquet"), os.path.join(out, "table"),
                                  os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return spark.read.schema(ingest.PAYMENTS).parquet(os.path.join(out, "table"))


def ce_stream_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Stream hourly attempts and CE per terminal; return the result table."""
    out = state_folder(spark, "ce-hourly", path)
    m = open_mirror(spark, path)
    q = streaming.ce_hourly_stream(m, os.path.join(path, "payments.parquet"), os.path.join(out, "table"),
                                   os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return streaming.hourly_table(spark, os.path.join(out, "table")).read()


def terminal_status_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the status of every terminal; return the status table."""
    out = state_folder(spark, "terminal-status", path)
    m = open_mirror(spark, path)
    streaming.terminal_status_stream(m, os.path.join(path, "payments.parquet"), os.path.join(out, "table"),
                                     os.path.join(out, "checkpoint")).awaitTermination()
    return streaming.status_table(spark, os.path.join(out, "table")).read()


def ce_snapshot_capture(spark: SparkSession, path: str) -> DataFrame:
    """Append today's CE counts to a snapshot table partitioned by date."""
    return reconcile.capture(open_mirror(spark, path), state_folder(spark, "ce-snapshots", path))


def export_raw_quarterly(spark: SparkSession, path: str) -> DataFrame:
    """Write the raw archive and quarter files; return the exported rows."""
    m = open_mirror(spark, path)
    out = run_folder(spark, "export-raw")
    raw = m.pin(export.export_raw(m), "raw-export")
    export.write_manifest(m, export.write_raw_quarterly(m, raw, out), out)
    return raw


def export_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Write the raw archive and quarter files; return their manifest."""
    return export.raw_export_manifest(open_mirror(spark, path), run_folder(spark, "export-raw"))


def terminal_day_rollup_sync(spark: SparkSession, path: str) -> DataFrame:
    """Bring the stored daily rollup of every terminal up to date and return it."""
    return rollup.sync(open_mirror(spark, path), state_folder(spark, "terminal-days", path), "year").drop("last_unit")


def owner_history_build(spark: SparkSession, path: str) -> DataFrame:
    """Write the ownership history of every terminal and return it."""
    m = open_mirror(spark, path)
    return m.pin(fleet.owner_history(m), "owner-history")


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df``, written as CSV with a header under a new folder."""
    export.write_csv(df, run_folder(spark, name))
    return df


def export_daily(spark: SparkSession, path: str) -> DataFrame:
    """Write the daily totals as CSV and return them."""
    return _written(spark, export.export_daily(open_mirror(spark, path)), "export-daily")


def export_units(spark: SparkSession, path: str) -> DataFrame:
    """Write the units with their payment totals as CSV and return them."""
    return _written(spark, export.export_units(open_mirror(spark, path)), "export-units")


def export_bundle_run(spark: SparkSession, path: str) -> DataFrame:
    """Write the full CSV export and return its manifest."""
    return export.export_bundle(open_mirror(spark, path), run_folder(spark, "export"))


def growth_report_run(spark: SparkSession, path: str) -> DataFrame:
    return reports.run_report(open_mirror(spark, path), reports.GROWTH, run_folder(spark, "growth-report"))


def kpi_report_run(spark: SparkSession, path: str) -> DataFrame:
    return reports.run_report(open_mirror(spark, path), reports.KPI, run_folder(spark, "kpi-report"))


def org_report_run(spark: SparkSession, path: str) -> DataFrame:
    return reports.run_report(open_mirror(spark, path), reports.org_sections(), run_folder(spark, "org-report"))


def drilldown_report_run(spark: SparkSession, path: str) -> DataFrame:
    return reports.run_report(open_mirror(spark, path), reports.DRILLDOWN, run_folder(spark, "drilldown-report"))


def ce_day_report_run(spark: SparkSession, path: str) -> DataFrame:
    return reports.run_report(open_mirror(spark, path), reports.ce_day_sections(), run_folder(spark, "ce-day-report"))


def reconcile_report_run(spark: SparkSession, path: str) -> DataFrame:
    return reports.run_report(open_mirror(spark, path), reports.RECONCILE, run_folder(spark, "reconcile-report"))


def venue_report_run(spark: SparkSession, path: str) -> DataFrame:
    return reports.run_report(open_mirror(spark, path), reports.venue_sections(), run_folder(spark, "venue-report"))


def table_profile_run(spark: SparkSession, path: str) -> DataFrame:
    return reports.run_report(open_mirror(spark, path), reports.TABLE_PROFILE, run_folder(spark, "table-profile"),
                              pin=False)
