"""Conditional-sum measures: source buckets, programmes and channels.

Each measure is a per-row SQL ``CASE`` expression built from the rule set;
all measures of a grouping are summed in one ``agg`` (one shuffle).  Unlike
``pivot`` this lets a row count in several measures (a programme total and a
bucket) and needs no pass to discover pivot values.  One expression per
measure also keeps plan building cheap however long the code lists are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.rules import ReportRules

MONEY = "decimal(38,2)"
CHANNELS = ("amt_recurring_or_online", "amt_direct_contrib", "amt_pass_the_hat")
PROGRAM_COLUMNS = ("federal_contrib_amt", "nonfederal_contrib_amt")


def bucket_names(rules: ReportRules) -> list[str]:
    return [b.name for b in rules.buckets]


def measure_names(rules: ReportRules) -> list[str]:
    """The 27 measures of a totals row, in output order."""
    return [*bucket_names(rules), *PROGRAM_COLUMNS, *CHANNELS, "total_contrib_amt"]


def report_measures(rules: ReportRules) -> list[str]:
    """The 23 measures the report shows: buckets, then programme totals."""
    return [*bucket_names(rules), *PROGRAM_COLUMNS]


def _ints(values) -> str:
    return ", ".join(str(int(v)) for v in values)


def _when(cond: str, value: str = "amount") -> str:
    return f"CASE WHEN {cond} THEN {value} END"


def _common(rules: ReportRules) -> dict[str, str]:
    out = {b.name: _when(f"code IN ({_ints(b.codes)})") for b in rules.buckets}
    out["federal_contrib_amt"] = _when(f"program_id = {int(rules.federal_program)}")
    out["nonfederal_contrib_amt"] = _when(f"program_id = {int(rules.non_federal_program)}")
    return out


def main_measure_values(rules: ReportRules) -> dict[str, str]:
    """Per-row values of the 27 measures for ordinary (non-transfer) rows, as SQL expressions."""
    out = _common(rules)
    transfers = set(rules.transfer_codes)
    recurring = [c for c in rules.bucket_codes("recurring") if c not in transfers]
    out["amt_recurring_or_online"] = _when(f"code IN ({_ints(recurring)})")
    out["amt_direct_contrib"] = _when(f"code IN ({_ints(rules.bucket_codes('direct'))})")
    out["amt_pass_the_hat"] = _when(f"code IN ({_ints(rules.bucket_codes('pass_the_hat'))})")
    out["total_contrib_amt"] = "amount"
    return out


def transfer_measure_values(rules: ReportRules) -> dict[str, str]:
    """Per-row values for transfers: channels follow programme and payment type."""
    out = _common(rules)
    on_program = f"program_id = {int(rules.transfer_program)}"
    out["amt_recurring_or_online"] = _when(
        f"{on_program} AND payment_type_id IN ({_ints(rules.transfer_recurring_payment_types)})")
    out["amt_direct_contrib"] = _when(
        f"{on_program} AND payment_type_id IN ({_ints(rules.transfer_direct_payment_types)})")
    out["amt_pass_the_hat"] = "CAST(NULL AS DECIMAL(18,2))"
    out["total_contrib_amt"] = "amount"
    return out


def plain_sums(names: list[str]) -> list[Column]:
    """Sums of already-aggregated measures; NULL stays NULL when nothing joins."""
    return [F.expr(f"CAST(SUM({n}) AS {MONEY})").alias(n) for n in names]
