"""Named jobs over an input folder: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  They read the
inputs of ``folder`` (one Parquet dataset per table), apply
:data:`tributary.rules.DEFAULT_RULES` unless given other rules, and return a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tributary.operators import attribution, eligibility, hierarchy, totals, trailing
from tributary.operators import audits as _audits
from tributary.operators import corrections as _corrections
from tributary.operators import contributors as _contributors
from tributary.operators import gifts as _gifts
from tributary.operators import lapse as _lapse
from tributary.operators import levels as _levels
from tributary.operators import line_items as _line_items
from tributary.operators import merges as _merges
from tributary.operators import receipts as _receipts
from tributary.operators import resolution as _resolution
from tributary.plans import contacts as _contacts
from tributary.plans import loads as _loads
from tributary.plans import runs as _runs
from tributary.plans import scenarios as _scenarios
from tributary.session import scratch_folder
from tributary.streaming import jobs as _streams
from tributary.rules import DEFAULT_RULES, ReportRules, with_dormant_merger, with_payment_type_filter
from tributary.sources.tables import Tables, load_tables


def _tables(spark: SparkSession, folder: str) -> Tables:
    return load_tables(spark, folder)


def eligible_contributions(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Valid contributions of the period at contribution x credit x code x unit grain."""
    return eligibility.eligible_contributions(_tables(spark, folder), rules)


def credited_party(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Ordinary eligible rows credited to the attributed contact, else the contributor."""
    return attribution.credited_party(_tables(spark, folder), rules)


def main_bucket_totals(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Ordinary money in 21 buckets, 2 programmes, 3 channels and a total per party, unit, root."""
    return totals.main_bucket_totals(_tables(spark, folder), rules)


def transfer_totals(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Committee-to-committee transfers re-credited by code and contributor, then rooted."""
    return totals.transfer_totals(_tables(spark, folder), rules)


def merged_branch_totals(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Main and transfer totals without repeated rows, regrouped per party, unit and root."""
    return totals.merged_branch_totals(_tables(spark, folder), rules)


def audit_detail(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Totals per corrected root and credited party with channels and residual."""
    return totals.audit_detail(_tables(spark, folder), rules)


def audit_detail_dormant_mergers(spark: SparkSession, folder: str,
                                 rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The audit level with the switched-off merger correction enabled."""
    return totals.audit_detail(_tables(spark, folder), with_dormant_merger(rules))


def pinned_rollup(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The hierarchy as the list of affiliates sees it, with pinned units as roots."""
    return hierarchy.pinned_rollup(_tables(spark, folder), rules)


def active_root_spine(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Active, non-excluded top-level affiliates with their attributes and status text."""
    return hierarchy.active_root_spine(_tables(spark, folder), rules)


def local_trailing_average(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES,
                           as_of: dt.date | None = None) -> DataFrame:
    """Rounded-up 13-month average membership per local reference, unit, name and root.

    The months before ``as_of`` count; without it, those before the rules' own date.
    """
    return trailing.local_trailing_average(_tables(spark, folder), rules.with_as_of(as_of or rules.as_of))


def root_trailing_size(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES,
                       as_of: dt.date | None = None) -> DataFrame:
    """Size of each top-level affiliate on ``as_of``: the sum of its locals' trailing averages."""
    return trailing.root_trailing_size(_tables(spark, folder), rules.with_as_of(as_of or rules.as_of))


def rolling_local_size_series(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Monthly series of each local's trailing average, August 2021 to July 2023."""
    return trailing.rolling_local_size_series(_tables(spark, folder), rules)


def root_size_series(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Each root's size as reported at the start of every month of 2022."""
    return trailing.root_size_series(_tables(spark, folder), rules)


def size_change_by_root(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Year-on-year change in each root's trailing size."""
    return trailing.size_change_by_root(_tables(spark, folder), rules)


def observation_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Local-months reported more than once."""
    return trailing.observation_duplicates(_tables(spark, folder))


def observation_gaps(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Trailing-window months in which a local sent no figure."""
    return trailing.observation_gaps(_tables(spark, folder), rules)


def flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Use of each statistical flag and flag rows pointing at nothing."""
    return trailing.flag_summary(_tables(spark, folder))


def distinct_contributors_by_root(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Distinct contributors and gifts of ordinary money per corrected root."""
    return _contributors.distinct_contributors_by_root(_tables(spark, folder), rules)


def approx_distinct_contributors_by_root(spark: SparkSession, folder: str,
                                         rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Sketch-based distinct contributor estimate per corrected root."""
    return _contributors.approx_distinct_contributors_by_root(_tables(spark, folder), rules)


def contributor_concentration_by_root(spark: SparkSession, folder: str,
                                      rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Share of each root's money given by its ten largest contributors."""
    return _contributors.contributor_concentration_by_root(_tables(spark, folder), rules)


def top_contributors_by_root(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The five largest contributors of each corrected root."""
    return _contributors.top_contributors_by_root(_tables(spark, folder), rules)


def multi_root_contributions(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Contributions counted in full under several roots."""
    return _contributors.multi_root_contributions(_tables(spark, folder), rules)


def payment_type_mix_by_root(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Each corrected root's money by payment type."""
    return _contributors.payment_type_mix_by_root(_tables(spark, folder), rules)


def sample_audit_contributions(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES,
                               k: int = 5, seed: int = 17) -> DataFrame:
    """A seeded random sample of up to k contributions per corrected root."""
    return _contributors.sample_audit_contributions(_tables(spark, folder), rules, k, seed)


def recurring_donors(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Contributors giving through recurring sources in at least six months of the period."""
    return _contributors.recurring_donors(_tables(spark, folder), rules)


def lapsed_recurring_donors(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Recurring givers of late 2021 with no recurring gift in the third quarter of 2022."""
    return _contributors.lapsed_recurring_donors(_tables(spark, folder), rules)


def contributor_cohort_retention(spark: SparkSession, folder: str,
                                 rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Contributors still giving, by first-gift month and months since."""
    return _contributors.contributor_cohort_retention(_tables(spark, folder), rules)


def contributor_profile(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Lifetime giving summary per contributor."""
    return _contributors.contributor_profile(_tables(spark, folder), rules)


def giving_streaks(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Longest run of consecutive gift months per contributor."""
    return _contributors.giving_streaks(_tables(spark, folder), rules)


def near_duplicate_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Different contribution ids with the same contributor, amount and received day."""
    return _contributors.near_duplicate_contributions(_tables(spark, folder))


def daily_valid_contributions(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Daily count and money of valid gifts in 2022."""
    return _contributors.daily_valid_contributions(_tables(spark, folder), rules)


def approx_heavy_contributors(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Contributors behind the largest shares of valid gift rows."""
    return _contributors.approx_heavy_contributors(_tables(spark, folder), rules)


def member_participation_rate(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Share of each active affiliate's members who gave in the period."""
    return _contributors.member_participation_rate(_tables(spark, folder), rules)


def median_gift_by_bucket(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Lower median gift per source bucket."""
    return _gifts.median_gift_by_bucket(_tables(spark, folder), rules)


def approx_gift_quantiles_by_bucket(spark: SparkSession, folder: str,
                                    rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile gift per source bucket."""
    return _gifts.approx_gift_quantiles_by_bucket(_tables(spark, folder), rules)


def amount_outliers_by_bucket(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Gifts far from their bucket's median, in median absolute deviations."""
    return _gifts.amount_outliers_by_bucket(_tables(spark, folder), rules)


def code_totals(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Eligible money per source code, including unbucketed and transfer codes."""
    return _gifts.code_totals(_tables(spark, folder), rules)


def input_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against stored column types of every input."""
    return _audits.input_schema_check(_tables(spark, folder))


def input_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and first-column key problems of every input."""
    return _audits.input_key_audit(_tables(spark, folder))


def orphan_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """References between inputs that are null or point at nothing."""
    return _audits.orphan_reference_audit(_tables(spark, folder))


def hierarchy_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose place in the hierarchy is missing, repeated, ambiguous or unknown."""
    return _audits.hierarchy_integrity(_tables(spark, folder))


def root_contact_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Roots with several display contacts."""
    return _audits.root_contact_conflicts(_tables(spark, folder))


def contact_unit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts linked to several units."""
    return _audits.contact_unit_conflicts(_tables(spark, folder))


def org_name_matches(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Organisation names equal up to case, spacing and Unicode form: merge candidates."""
    return _audits.org_name_matches(_tables(spark, folder), rules)


def eligibility_reconciliation(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Money removed by each validity rule and repeated by the bridge joins."""
    return _audits.eligibility_reconciliation(_tables(spark, folder), rules)


def money_outside_report(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Ordinary eligible money by whether and why it misses the report."""
    return _audits.money_outside_report(_tables(spark, folder), rules)


def suppressed_money_by_code(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Valid period money carrying errors, loans, refunds or interest codes."""
    return _audits.suppressed_money_by_code(_tables(spark, folder), rules)


def canceled_money_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled contributions of 2022 per received month."""
    return _audits.canceled_money_by_month(_tables(spark, folder))


def transfer_override_audit(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Transfers per code and contributor, and which are re-credited."""
    return _audits.transfer_override_audit(_tables(spark, folder), rules)


def totals_reconciliation(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per audit row, money outside every bucket and outside both programmes."""
    return _audits.totals_reconciliation(_tables(spark, folder), rules)


def monthly_root_totals(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Money per corrected root and received month."""
    return _scenarios.monthly_root_totals(_tables(spark, folder), rules)


def ytd_totals_by_month_end(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Year-to-date totals per corrected root at each month end."""
    return _scenarios.ytd_totals_by_month_end(_tables(spark, folder), rules)


def year_over_year_root_totals(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Period money per corrected root against the same span a year earlier."""
    return _scenarios.year_over_year_root_totals(_tables(spark, folder), rules)


def report_restatement_between_loads(spark: SparkSession, folder: str,
                                     rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """How rows loaded after 2022-10-15 changed each root's total."""
    return _scenarios.report_restatement_between_loads(_tables(spark, folder), rules)


def year_end_forecast_by_root(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Full-year money forecast per active affiliate."""
    return _scenarios.year_end_forecast_by_root(_tables(spark, folder), rules)


def run_contribution_report(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES,
                            output: str | None = None) -> DataFrame:
    """Validate inputs, compute the report, keep it in ``output`` and return it sorted."""
    output = output or scratch_folder(spark, "contribution-report")
    return _runs.run_contribution_report(spark, folder, output, rules)


def report_history_upsert(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES,
                          history: str | None = None) -> DataFrame:
    """Report runs for 2022-10-01, 2022-11-01 and 2022-10-01 again into one history."""
    history = history or scratch_folder(spark, "report-history")
    runs = [dt.date(2022, 10, 1), dt.date(2022, 11, 1), dt.date(2022, 10, 1)]
    return _runs.report_history_upsert(spark, folder, history, rules, runs)


def root_totals_stream(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES,
                       work: str | None = None) -> DataFrame:
    """Year-to-date totals per corrected root, maintained from a contributions stream."""
    work = work or scratch_folder(spark, "root-totals-stream")
    return _streams.root_totals_stream(spark, folder, f"{work}/output", f"{work}/checkpoint", rules)


def late_arrival_monitor_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Contributions per arrival day and lateness band, from a contributions stream."""
    work = work or scratch_folder(spark, "late-arrival-stream")
    return _streams.late_arrival_monitor_stream(spark, folder, f"{work}/output", f"{work}/checkpoint")


def trailing_size_stream(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES,
                         work: str | None = None) -> DataFrame:
    """Root sizes maintained from a stream of monthly observations."""
    work = work or scratch_folder(spark, "trailing-size-stream")
    return _streams.trailing_size_stream(spark, folder, f"{work}/output", f"{work}/checkpoint", rules)


def root_resolution_fixpoint(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Each unit's final root after following links and corrections to the end."""
    return _resolution.root_resolution_fixpoint(_tables(spark, folder), rules)


def lapse_risk_scores(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Lapse risk of each recurring contributor from a model trained on past lapses."""
    return _lapse.lapse_risk_scores(_tables(spark, folder), rules)


def unmapped_unit_money(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Money per unit missing from the roll-up, to prioritise registry fixes."""
    return _audits.unmapped_unit_money(_tables(spark, folder), rules)


def display_contact_gaps(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Active affiliates with money but no display contact."""
    return _audits.display_contact_gaps(_tables(spark, folder), rules)


def itemized_federal_receipts(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Federal gifts with which their contributor's total for the year is above 200 dollars."""
    return _receipts.itemized_federal_receipts(_tables(spark, folder), rules)


def canceled_gift_replacements(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Every cancelled gift with the valid gift that replaced it within 14 days, if any."""
    return _receipts.canceled_gift_replacements(_tables(spark, folder), rules)


def report_line_items(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """The gifts behind each active affiliate's totals."""
    return _line_items.report_line_items(_tables(spark, folder), rules)


def single_count_report(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Money per affiliate and source with every gift counted once."""
    return _line_items.single_count_report(_tables(spark, folder), rules)


def unattributed_money_by_root(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Gifts that credit nobody, under the roots of their contributor's own units."""
    return _line_items.unattributed_money_by_root(_tables(spark, folder), rules)


def merger_correction_impact(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Units, money and members that each merger correction still concerns."""
    return _corrections.merger_correction_impact(_tables(spark, folder), rules)


def refreshed_root_contacts(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES,
                            output: str | None = None) -> DataFrame:
    """The display-contact list with a proposal for every active affiliate that lacks one, also written to ``output``."""
    return _contacts.write_root_contacts(spark, folder, output or scratch_folder(spark, "root-contacts"), rules)


def report_diff_between_runs(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES, store: str | None = None,
                             loads: tuple[dt.datetime, dt.datetime] = (dt.datetime(2022, 10, 15), dt.datetime(9999, 1, 1)),
                             ) -> DataFrame:
    """What gifts loaded after 2022-10-15 changed per root and measure, between two stored reports."""
    return _loads.report_diff_between_runs(spark, folder, store or scratch_folder(spark, "report-versions"), rules, loads)


def incremental_report_refresh(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES, work: str | None = None,
                               load_times: tuple[dt.datetime, ...] = (
                                   dt.datetime(2022, 10, 15), dt.datetime(2023, 1, 1), dt.datetime(2025, 1, 1))) -> DataFrame:
    """The report after each of three loads, from stored totals that each load only corrects."""
    return _loads.incremental_report_refresh(spark, folder, work or scratch_folder(spark, "report-refresh"), rules, list(load_times))


def membership_level_shifts(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Spans of months in which each local's membership kept its level."""
    return _levels.membership_level_shifts(_tables(spark, folder), rules)


def org_merge_plan(spark: SparkSession, folder: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Organisations with equal or misspelt names, and which of them to keep."""
    return _merges.org_merge_plan(_tables(spark, folder), rules)
