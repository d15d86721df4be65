"""A current list of display contacts, to replace the static one with its gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.hierarchy import active_root_spine
from tributary.operators.totals import Pipeline
from tributary.rules import ReportRules
from tributary.sinks.store import read_latest, write_version
from tributary.sources.tables import SCHEMAS, Tables, load_tables


def refreshed_root_contacts(tables: Tables, rules: ReportRules) -> DataFrame:
    """The listed display contacts and a proposal for each active affiliate without one.

    Of the organisations in an affiliate's own unit, the one credited with most of the
    affiliate's money is proposed (the smaller id if equal).  An affiliate with none to choose
    from stays ``open``.  Listed contacts without a name take it from the contacts table.
    """
    contacts, listed = tables["contacts"], tables["root_contacts"]
    names = contacts.select("contact_id", F.col("official_name").alias("known_name"))
    kept = listed.join(names, "contact_id", "left").select(
        "contact_id", "state", F.coalesce("official_name", "known_name").alias("official_name"), "root_id",
        F.lit("kept").alias("source")).distinct()
    gaps = active_root_spine(tables, rules).select("root_id", "state").join(listed.select("root_id"), "root_id", "left_anti")
    named = contacts.where((F.col("contact_mode") == rules.organisation_mode) & F.col("official_name").rlike(r"(?U)\S"))
    candidates = (tables["contact_units"].withColumnRenamed("unit_id", "root_id").join(gaps, "root_id", "left_semi").distinct()
                  .join(named.select("contact_id", "official_name"), "contact_id"))
    money = Pipeline(tables, rules).audit.groupBy("root_id", F.col("credited_id").alias("contact_id")).agg(
        F.sum("total_contrib_amt").alias("credited"))
    # the greatest amount, then the smallest id, by one aggregation
    rank = F.struct(F.coalesce("credited", F.lit(0)), -F.col("contact_id"))
    best = candidates.join(money, ["root_id", "contact_id"], "left").groupBy("root_id").agg(
        F.max_by(F.struct("contact_id", "official_name"), rank).alias("best"))
    filled = gaps.join(best, "root_id", "left").select(
        "best.contact_id", "state", "best.official_name", "root_id",
        F.when(F.col("best").isNull(), "open").otherwise("proposed").alias("source"))
    return kept.unionByName(filled)


def write_root_contacts(spark: SparkSession, input_folder: str, output_folder: str, rules: ReportRules) -> DataFrame:
    """Write the refreshed list for review, and from it a table to read instead of ``root_contacts``.

    ``review`` below the output folder holds all rows with their source, ``root_contacts`` those
    with a contact in the columns of the input, which itself stays as it is.  Returns the rows
    for review as stored.
    """
    review, table = f"{output_folder}/review", f"{output_folder}/root_contacts"
    write_version(refreshed_root_contacts(load_tables(spark, input_folder), rules), review, {})
    stored = read_latest(spark, review, [])
    write_version(stored.where("source <> 'open'").select(*SCHEMAS["root_contacts"].names), table, {})
    return stored
