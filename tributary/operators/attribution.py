"""Credit each eligible row to a party and name it.

An ordinary row goes to its attributed contact, else to the contributor.  A
committee-to-committee transfer goes to whom the overrides name for its code and
contributor, else to nobody; an override may also move it to another unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.eligibility import ELIGIBLE_COLUMNS, eligible_rows
from tributary.rules import ReportRules
from tributary.sources.tables import Tables

CREDITED_COLUMNS = (*ELIGIBLE_COLUMNS, "credited_id", "credited_name")


def credited_rows(eligible: DataFrame, rules: ReportRules) -> DataFrame:
    """All eligible rows with ``is_transfer``, ``credited_id``, ``credited_name`` and the credited unit.

    The party's name comes from the contact lookups already made during
    eligibility, so no third join against the contacts table is needed.  The
    unit of an ordinary row stays the attributed contact's: a contributor fallback has none.
    """
    is_transfer = F.col("code").isin(*rules.transfer_codes)
    party, name = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    unit = F.col("unit_id")
    for o in reversed(rules.transfer_overrides):
        hit = (F.col("code") == o.code) & (F.col("contributor_id") == o.contributor_id)
        party = F.when(hit, F.lit(o.credited_id).cast("bigint")).otherwise(party)
        name = F.when(hit, F.lit(o.credited_name)).otherwise(name)
        if o.unit_id is not None:
            unit = F.when(hit, F.lit(o.unit_id).cast("bigint")).otherwise(unit)
    return eligible.withColumns({
        "is_transfer": is_transfer,
        "credited_id": F.when(is_transfer, party).otherwise(F.coalesce("attributed_id", "contributor_id")),
        "credited_name": F.when(is_transfer, name).when(F.col("attributed_id").isNotNull(), F.col("attributed_name"))
        .otherwise(F.col("contributor_name")),
        "unit_id": unit,
    })


def credit_rows(eligible: DataFrame, rules: ReportRules) -> DataFrame:
    """Ordinary rows with their credited party."""
    return credited_rows(eligible.where(~F.col("code").isin(*rules.transfer_codes)), rules).drop("is_transfer")


def credited_party(tables: Tables, rules: ReportRules) -> DataFrame:
    return credit_rows(eligible_rows(tables, rules), rules).select(*CREDITED_COLUMNS)
