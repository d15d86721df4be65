"""Business rules of the contribution report, held as immutable configuration.

Every operator takes a :class:`ReportRules` (or one of its parts) instead of
hard-coding ids, so a different organisation, period or merger list is a new
``ReportRules`` value rather than a code change.  ``DEFAULT_RULES`` holds the
rule set the report is run with today.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Period:
    """Received-date window: ``start <= received_at <= end`` (both inclusive).

    ``end`` is a timestamp, so an end of ``2022-09-30 00:00`` keeps nothing
    received later on 30 September.
    """

    start: dt.datetime
    end: dt.datetime

    @staticmethod
    def year_through(year: int, month: int, day: int) -> "Period":
        return Period(dt.datetime(year, 1, 1), dt.datetime(year, month, day))


@dataclass(frozen=True)
class Bucket:
    """A source bucket: output column name, the codes it sums, and its channel."""

    name: str
    codes: tuple[int, ...]
    channel: str  # "recurring", "direct", "pass_the_hat" or "other"


@dataclass(frozen=True)
class TransferOverride:
    """Re-credit a committee-to-committee transfer code from one contributor."""

    code: int
    contributor_id: int
    credited_id: int
    credited_name: str
    unit_id: int | None = None  # None keeps the attributed contact's unit


@dataclass(frozen=True)
class RootRule:
    """One ordered merger correction; ``on`` is "root" or "unit"."""

    on: str
    sources: tuple[int, ...]
    target: int


@dataclass(frozen=True)
class StaffOverride:
    root_id: int
    contact_id: int
    name: str


@dataclass(frozen=True)
class ReportRules:
    period: Period
    as_of: dt.date
    buckets: tuple[Bucket, ...]
    federal_program: int
    non_federal_program: int
    organisation_mode: int
    suppressed_codes: tuple[int, ...]
    transfer_codes: tuple[int, ...]
    transfer_overrides: tuple[TransferOverride, ...]
    transfer_program: int
    transfer_recurring_payment_types: tuple[int, ...]
    transfer_direct_payment_types: tuple[int, ...]
    root_rules: tuple[RootRule, ...]
    pinned_units: tuple[int, ...]
    active_statuses: tuple[int, ...]
    excluded_roots: tuple[int, ...]
    excluded_name: str
    staff_override: StaffOverride
    trailing_months: tuple[int, int]
    keep_flags: tuple[int, ...]
    drop_flags: tuple[int, ...]
    payment_types: tuple[int, ...] | None = None  # optional eligibility filter
    recurring_codes: tuple[int, ...] = field(default=())
    # contacts known to carry a large share of rows, and how widely to spread them
    hot_contacts: tuple[int, ...] = ()
    salt_buckets: int = 64

    @property
    def programs(self) -> tuple[int, int]:
        return (self.federal_program, self.non_federal_program)

    def with_period(self, period: Period) -> "ReportRules":
        return replace(self, period=period)

    def with_as_of(self, as_of: dt.date) -> "ReportRules":
        return replace(self, as_of=as_of)

    def bucket_codes(self, channel: str) -> tuple[int, ...]:
        return tuple(c for b in self.buckets if b.channel == channel for c in b.codes)


# Source buckets in report order: column name, contribution codes, channel.
_BUCKETS = (
    Bucket("payroll_deduction", (1004914, 1005001), "recurring"),
    Bucket("payroll_deduction_retirees", (1005002, 1005007), "recurring"),
    Bucket("upay", (1004992, 1004924), "recurring"),
    Bucket("upay_retirees", (1005010,), "recurring"),
    Bucket("efts", (1004926,), "recurring"),
    Bucket("payroll_deduction_non_federal", (1004999,), "recurring"),
    Bucket("ieb_payroll", (1005003,), "recurring"),
    Bucket("affiliate_staff_payroll_deduction", (1005004,), "recurring"),
    Bucket("intl_payroll_deduction", (1005005,), "recurring"),
    Bucket("wepay_recurring", (1004998, 1004923, 1004916), "recurring"),
    Bucket("wepay_recurring_retiree", (1005009,), "recurring"),
    Bucket("direct_contribution", (1004925,), "direct"),
    Bucket("direct_contribution_retirees", (1005006,), "direct"),
    Bucket("wepay_direct", (1004997, 1004927), "direct"),
    Bucket("wepay_direct_retirees", (1005008,), "direct"),
    Bucket("pass_the_hat", (1004919,), "pass_the_hat"),
    Bucket("late_backup", (1005031,), "other"),
    Bucket("no_backup_retirees", (1005011,), "other"),
    Bucket("no_backup", (1004918,), "other"),
    Bucket("sales", (1004920,), "other"),
    Bucket("fundraiser", (1004921,), "other"),
)

# Merger corrections in the order they are tried; the first match wins.
_ROOT_RULES = (
    RootRule("root", (673,), 4575),
    RootRule("root", (4579,), 4576),
    RootRule("root", (6694,), 6693),
    RootRule("root", (15416,), 675),
    RootRule("root", (4602,), 4596),
    RootRule("root", (700,), 6857),
    RootRule("root", (4595,), 4598),
    RootRule("root", (691,), 6880),
    RootRule("root", (4562,), 15525),
    RootRule("root", (9869,), 4597),
    RootRule("root", (674,), 4568),
    RootRule("unit", (6863,), 6863),
    RootRule("root", (6847,), 6863),
    RootRule("root", (8942,), 6842),
    RootRule("root", (4593, 4601, 4603), 15525),
)

# The merger correction that is kept switched off: five roots folded into 207.
DORMANT_MERGER = RootRule("root", (2355, 2356, 8612, 208, 2357), 207)

DEFAULT_RULES = ReportRules(
    period=Period.year_through(2022, 9, 30),
    as_of=dt.date(2022, 11, 2),
    buckets=_BUCKETS,
    federal_program=42,
    non_federal_program=43,
    organisation_mode=2,
    # errors, loans, refunds and interest
    suppressed_codes=(1004993, 1004994, 1004995, 1004996, 1005012),
    # committee-to-committee transfers: payroll, retiree payroll
    transfer_codes=(1005001, 1005002),
    transfer_overrides=(
        TransferOverride(1005001, 100000001, 100000002, "Metro District Council Fund"),
        TransferOverride(1005002, 100000001, 100000003, "Metro Retiree Association", 6857),
    ),
    transfer_program=42,
    transfer_recurring_payment_types=(1, 7, 11, 17),
    transfer_direct_payment_types=(1, 5, 6),
    root_rules=_ROOT_RULES,
    pinned_units=(6863,),
    active_statuses=(17001, 17002, 17007, 17010),
    excluded_roots=(692, 6694, 14429),
    excluded_name="PEOPLE UNKNOWN",
    staff_override=StaffOverride(6837, 100000004, "International Union Staff"),
    trailing_months=(1, 13),
    keep_flags=(9,),
    drop_flags=(2, 3),
    # the council remittance account gives a large share of all gifts
    hot_contacts=(100000001,),
    # recurring and online codes: buckets 1-11 without the transfer codes
    recurring_codes=(
        1004914, 1004923, 1004924, 1004926, 1004992, 1004999, 1005003,
        1005004, 1005005, 1005007, 1005009, 1005010, 1004998, 1004916,
    ),
)


def with_dormant_merger(rules: ReportRules) -> ReportRules:
    """Insert the switched-off merger rule after the 8942 rule, before the last one."""
    ordered = list(rules.root_rules)
    ordered.insert(len(ordered) - 1, DORMANT_MERGER)
    return replace(rules, root_rules=tuple(ordered))


def with_payment_type_filter(rules: ReportRules, types=(1, 11, 17)) -> ReportRules:
    """The switched-off eligibility option that keeps only some payment types."""
    return replace(rules, payment_types=tuple(types))
