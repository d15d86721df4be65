"""Data-quality and reconciliation audits of the inputs and of the report's money.

They explain why report totals differ from raw sums: repeated rows and keys,
references that point at nothing, validity rules that drop money, bridge
joins that repeat it, and money whose root never reaches the report.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.dates import DAY_MICROS, in_period, micros_between
from tributary.functions.measures import MONEY, bucket_names
from tributary.operators.eligibility import valid_contribution
from tributary.operators.hierarchy import active_root_spine, corrected_root
from tributary.operators.totals import Pipeline
from tributary.rules import Period, ReportRules
from tributary.sources.tables import INPUT_TABLES, Tables, schema_rows

SCHEMA_CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()), T.StructField("found_type", T.StringType()),
    T.StructField("ok", T.BooleanType()),
])


def input_schema_check(tables: Tables) -> DataFrame:
    """Declared against stored column types, one row per declared or found column."""
    rows = schema_rows({n: tables.stored_schema(n) for n in INPUT_TABLES})
    return tables.spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def _key_profile(name: str, df: DataFrame) -> DataFrame:
    key = df.columns[0]
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = whole.groupBy(key).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum("variants").cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.col(key)).alias("distinct_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("variants") >= 2), F.lit(1))).alias("keys_with_conflicts"),
    ).select("table_name", "row_count", "distinct_rows",
             (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
             "null_keys", "distinct_keys", "keys_with_conflicts")


def input_key_audit(tables: Tables) -> DataFrame:
    """Row, duplicate and first-column key profile of every input table."""
    parts = [_key_profile(n, tables[n]) for n in INPUT_TABLES]
    return reduce(DataFrame.unionByName, parts)


# (child table, child column, parent table, parent column) of every reference.
REFERENCES = (
    ("contributions", "contributor_id", "contacts", "contact_id"),
    ("attributions", "attributed_id", "contacts", "contact_id"),
    ("contact_units", "contact_id", "contacts", "contact_id"),
    ("attributions", "contribution_id", "contributions", "contribution_id"),
    ("contribution_codes", "contribution_id", "contributions", "contribution_id"),
    ("contact_units", "unit_id", "units", "unit_id"),
    ("unit_rollup", "unit_id", "units", "unit_id"),
    ("unit_rollup", "root_id", "units", "unit_id"),
    ("root_contacts", "root_id", "units", "unit_id"),
    ("locals", "unit_id", "units", "unit_id"),
    ("units", "status_code", "status_codes", "status_code"),
    ("observations", "local_id", "locals", "local_id"),
    ("observation_flags", "observation_id", "observations", "observation_id"),
)


def orphan_reference_audit(tables: Tables) -> DataFrame:
    """Child rows whose reference is null or points at no parent row."""
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        keys = tables[parent].select(F.col(pcol).alias("_k"), F.lit(True).alias("_found")).distinct()
        # one row per value first, so a null or frequent value is one row of the join
        values = tables[child].groupBy(F.col(ccol).alias("_k")).agg(F.count(F.lit(1)).alias("n"))

        def rows(condition):
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

        parts.append(values.join(keys, "_k", "left").agg(
            F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("reference"),
            rows(F.lit(True)).alias("child_rows"),
            rows(F.col("_k").isNull()).alias("null_rows"),
            rows(F.col("_k").isNotNull() & F.col("_found").isNull()).alias("orphan_rows")))
    return reduce(DataFrame.unionByName, parts)


def hierarchy_integrity(tables: Tables) -> DataFrame:
    """Units whose roll-up is missing, repeated, ambiguous or points at unknown ids."""
    units = tables["units"].select("unit_id").distinct()
    known = units.select(F.col("unit_id").alias("root_id"), F.lit(True).alias("root_known"))
    rollup = tables["unit_rollup"].select("unit_id", "root_id").join(known, "root_id", "left")
    per_unit = rollup.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("rollup_rows"),
        F.countDistinct("root_id").alias("distinct_roots"),
        F.countDistinct(F.when(F.col("root_known").isNull(), F.col("root_id"))).alias("unknown_roots"))
    all_units = units.select("unit_id", F.lit(True).alias("in_units")).join(
        per_unit, "unit_id", "full")
    rows = all_units.select(
        "unit_id",
        F.coalesce("rollup_rows", F.lit(0)).cast("bigint").alias("rollup_rows"),
        F.coalesce("distinct_roots", F.lit(0)).cast("bigint").alias("distinct_roots"),
        F.coalesce("in_units", F.lit(False)).alias("in_units"),
        F.coalesce("unknown_roots", F.lit(0)).cast("bigint").alias("unknown_roots"))
    problem = (F.when(F.col("rollup_rows") == 0, F.lit("missing"))
               .when(F.col("distinct_roots") > 1, F.lit("ambiguous"))
               .when(F.col("rollup_rows") > F.col("distinct_roots"), F.lit("repeated"))
               .when(~F.col("in_units"), F.lit("unknown_unit"))
               .when(F.col("unknown_roots") > 0, F.lit("unknown_root")))
    return rows.withColumn("problem", problem)


def root_contact_conflicts(tables: Tables) -> DataFrame:
    """Roots with several distinct display contact rows."""
    rc = tables["root_contacts"].select("contact_id", "state", "official_name", "root_id").distinct()
    same_but_state = (rc.groupBy("root_id", "contact_id", "official_name")
                      .agg(F.count(F.lit(1)).alias("n"))
                      .groupBy("root_id").agg(F.max(F.col("n") >= 2).alias("doubles")))
    per_root = rc.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("display_rows"),
        F.countDistinct("contact_id").alias("contacts"),
        F.countDistinct("state").alias("states"))
    return (per_root.where(F.col("display_rows") >= 2).join(same_but_state, "root_id", "left")
            .select("root_id", "display_rows", "contacts", "states", "doubles"))


def contact_unit_conflicts(tables: Tables) -> DataFrame:
    """Contacts linked to two or more units, with the roots those units reach."""
    cu = tables["contact_units"].where(F.col("unit_id").isNotNull()).select("contact_id", "unit_id").distinct()
    multi = (cu.groupBy("contact_id").agg(F.count(F.lit(1)).alias("units"))
             .where(F.col("units") >= 2))
    roots = (cu.join(multi.select("contact_id"), "contact_id", "left_semi")
             .join(tables["unit_rollup"].select("unit_id", "root_id"), "unit_id", "left")
             .groupBy("contact_id").agg(F.countDistinct("root_id").alias("roots")))
    return multi.join(roots, "contact_id", "left").select(
        "contact_id", "units", F.coalesce("roots", F.lit(0)).cast("bigint").alias("roots"))


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """NFKC form, outer white space removed, inner runs made one space, lower case."""
    def norm(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).split()).lower()
    return names.map(norm)


def org_name_matches(tables: Tables, rules: ReportRules) -> DataFrame:
    """Organisation contacts whose names differ only in case, spacing or Unicode form."""
    # marked so that the filter on its result stays above it; pushed below, it would run the function again
    normalize = normalized_name.asNondeterministic()
    orgs = (tables["contacts"]
            .where((F.col("contact_mode") == rules.organisation_mode) & F.col("official_name").isNotNull())
            .select("contact_id", "official_name", normalize("official_name").alias("normalized_name"))
            .where(F.col("normalized_name") != ""))
    return (orgs.groupBy("normalized_name")
            .agg(F.countDistinct("contact_id").alias("contacts"),
                 F.countDistinct("official_name").alias("variants"),
                 F.min("contact_id").alias("min_id"), F.max("contact_id").alias("max_id"))
            .where(F.col("contacts") >= 2))


def eligibility_reconciliation(tables: Tables, rules: ReportRules) -> DataFrame:
    """Money each validity rule removes, and how much the bridge joins repeat."""
    p = rules.period
    c = tables["contributions"].select(
        "contribution_id", "amount", "received_at", "canceled_at", "program_id",
        "payment_type_id").distinct()
    counted = (Pipeline(tables, rules).eligible.groupBy("contribution_id")
               .agg(F.sum("amount").alias("counted")))
    reason = (F.when(~in_period(F.col("received_at"), p) | F.col("received_at").isNull(),
                     F.lit("out_of_period"))
              .when(~(F.col("amount") > 0) | F.col("amount").isNull(), F.lit("not_positive"))
              .when(F.col("canceled_at").isNotNull(), F.lit("canceled"))
              .when(~F.col("program_id").isin(*rules.programs) | F.col("program_id").isNull(),
                    F.lit("other_program")))
    if rules.payment_types is not None:
        reason = reason.when(~F.col("payment_type_id").isin(*rules.payment_types)
                             | F.col("payment_type_id").isNull(), F.lit("other_payment_type"))
    reason = reason.when(F.col("counted").isNull(), F.lit("no_eligible_row")).otherwise(F.lit("eligible"))
    return (c.join(counted, "contribution_id", "left")
            .groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("contributions"),
                 F.sum("amount").cast(MONEY).alias("amount"),
                 F.coalesce(F.sum("counted"), F.lit(0)).cast(MONEY).alias("counted_amount")))


def money_outside_report(tables: Tables, rules: ReportRules) -> DataFrame:
    """Ordinary eligible money by whether and why it misses the report."""
    credited = Pipeline(tables, rules).credited
    rollup = tables["unit_rollup"].select("unit_id", "root_id", F.lit(True).alias("_mapped"))
    spine = active_root_spine(tables, rules).select(F.col("root_id").alias("_root"),
                                                    F.lit(True).alias("_active"))
    paired = (credited.join(rollup, "unit_id", "left")
              .withColumn("_root", corrected_root("root_id", "unit_id", rules))
              .join(spine, "_root", "left"))
    reason = (F.when(F.col("unit_id").isNull(), F.lit("no_unit"))
              .when(F.col("_mapped").isNull(), F.lit("unmapped_unit"))
              .when(F.col("_active").isNull(), F.lit("root_not_in_spine"))
              .otherwise(F.lit("reported")))
    return (paired.groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("contribution_id").alias("contributions"),
                 F.sum("amount").cast(MONEY).alias("amount")))


def suppressed_money_by_code(tables: Tables, rules: ReportRules) -> DataFrame:
    """Valid gifts of the period carrying an excluded code, per code."""
    gifts = (tables["contributions"]
             .where(valid_contribution(F.col("amount"), rules, rules.period))
             .select("contribution_id", "amount").distinct())
    codes = (tables["contribution_codes"].where(F.col("code").isin(*rules.suppressed_codes))
             .select("contribution_id", "code").distinct())
    return (codes.join(gifts, "contribution_id")
            .groupBy("code").agg(F.count(F.lit(1)).alias("contributions"),
                                 F.sum("amount").cast(MONEY).alias("amount")))


def canceled_money_by_month(tables: Tables, year: int = 2022) -> DataFrame:
    """Cancelled contributions per received month, with the median days to cancel."""
    period = Period(dt.datetime(year, 1, 1), dt.datetime(year, 12, 31, 23, 59, 59, 999999))
    c = (tables["contributions"]
         .where(F.col("canceled_at").isNotNull() & in_period(F.col("received_at"), period))
         .select("contribution_id", "amount", "received_at", "canceled_at").distinct()
         .withColumn("days", F.floor(micros_between(F.col("received_at"), F.col("canceled_at"))
                                     / F.lit(DAY_MICROS)).cast("int")))
    # exact, and small in memory: days take few different values
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)")
    return (c.groupBy(F.month("received_at").alias("received_month"))
            .agg(F.count(F.lit(1)).alias("contributions"),
                 F.sum("amount").cast(MONEY).alias("amount"),
                 median.cast("int").alias("median_days_to_cancel")))


def transfer_override_audit(tables: Tables, rules: ReportRules) -> DataFrame:
    """Transfers per code and contributor, and whether that contributor's transfers are re-credited."""
    t = Pipeline(tables, rules).eligible.where(F.col("code").isin(*rules.transfer_codes))
    with_override = sorted({o.contributor_id for o in rules.transfer_overrides})
    return (t.groupBy("code", "contributor_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("contribution_id").alias("contributions"),
                 F.sum("amount").cast(MONEY).alias("amount"))
            .withColumn("overridden", F.coalesce(F.col("contributor_id").isin(*with_override),
                                                 F.lit(False))))


def totals_reconciliation(tables: Tables, rules: ReportRules) -> DataFrame:
    """Per audit row, money outside every bucket and outside both programmes."""
    audit = Pipeline(tables, rules).audit
    buckets = reduce(lambda a, b: a + b, [F.col(n) for n in bucket_names(rules)])
    return audit.select(
        "root_id", "credited_id", "credited_name", "total_contrib_amt",
        (F.col("total_contrib_amt") - buckets).cast(MONEY).alias("unbucketed"),
        (F.col("total_contrib_amt") - (F.col("federal_contrib_amt") + F.col("nonfederal_contrib_amt")))
        .cast(MONEY).alias("program_gap"))


# Reference SQL (DuckDB) for the default rules.
_FIRST_COLUMNS = (
    ("contributions", "contribution_id"), ("attributions", "contribution_id"),
    ("contribution_codes", "contribution_id"), ("contacts", "contact_id"),
    ("contact_units", "contact_id"), ("units", "unit_id"), ("unit_rollup", "unit_id"),
    ("status_codes", "status_code"), ("root_contacts", "contact_id"), ("locals", "local_id"),
    ("observations", "observation_id"), ("observation_flags", "observation_id"),
)

INPUT_KEY_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, SUM(n) AS row_count, COUNT(*) AS distinct_rows,
  SUM(n) - COUNT(*) AS repeated_rows, COALESCE(SUM(n) FILTER (WHERE {k} IS NULL), 0) AS null_keys,
  COUNT(DISTINCT {k}) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) d WHERE {k} IS NOT NULL
                         GROUP BY {k} HAVING COUNT(*) >= 2) c) AS keys_with_conflicts
FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL) g""" for t, k in _FIRST_COLUMNS)

ORPHAN_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}.{cc}->{p}.{pc}' AS reference, COUNT(*) AS child_rows,
  COUNT(*) FILTER (WHERE x.{cc} IS NULL) AS null_rows,
  COUNT(*) FILTER (WHERE x.{cc} IS NOT NULL
                   AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})) AS orphan_rows
FROM {c} x""" for c, cc, p, pc in REFERENCES)

HIERARCHY_INTEGRITY_SQL = """
WITH ids AS (SELECT unit_id FROM units UNION SELECT unit_id FROM unit_rollup),
per AS (
  SELECT i.unit_id, COUNT(r.unit_id) AS rollup_rows, COUNT(DISTINCT r.root_id) AS distinct_roots,
    COUNT(DISTINCT CASE WHEN r.root_id IS NOT NULL AND r.root_id NOT IN (SELECT unit_id FROM units)
                        THEN r.root_id END) AS unknown_roots,
    i.unit_id IN (SELECT unit_id FROM units) AS in_units
  FROM ids i LEFT JOIN unit_rollup r ON r.unit_id = i.unit_id
  GROUP BY i.unit_id
)
SELECT unit_id, rollup_rows, distinct_roots, in_units, unknown_roots,
  CASE WHEN rollup_rows = 0 THEN 'missing' WHEN distinct_roots > 1 THEN 'ambiguous'
       WHEN rollup_rows > distinct_roots THEN 'repeated' WHEN NOT in_units THEN 'unknown_unit'
       WHEN unknown_roots > 0 THEN 'unknown_root' END AS problem
FROM per"""

ROOT_CONTACT_CONFLICTS_SQL = """
WITH rc AS (SELECT DISTINCT contact_id, state, official_name, root_id FROM root_contacts)
SELECT root_id, COUNT(*) AS display_rows, COUNT(DISTINCT contact_id) AS contacts,
  COUNT(DISTINCT state) AS states,
  EXISTS (SELECT 1 FROM rc a JOIN rc b ON a.root_id = b.root_id AND a.contact_id = b.contact_id
          AND a.official_name IS NOT DISTINCT FROM b.official_name
          AND a.state IS DISTINCT FROM b.state WHERE a.root_id = rc.root_id) AS doubles
FROM rc GROUP BY root_id HAVING COUNT(*) >= 2"""

CONTACT_UNIT_CONFLICTS_SQL = """
WITH cu AS (SELECT DISTINCT contact_id, unit_id FROM contact_units WHERE unit_id IS NOT NULL)
SELECT cu.contact_id, COUNT(DISTINCT cu.unit_id) AS units, COUNT(DISTINCT r.root_id) AS roots
FROM cu LEFT JOIN unit_rollup r ON r.unit_id = cu.unit_id
GROUP BY cu.contact_id HAVING COUNT(DISTINCT cu.unit_id) >= 2"""

SUPPRESSED_MONEY_BY_CODE_SQL = """
WITH v AS (
  SELECT DISTINCT contribution_id, amount FROM contributions
  WHERE amount > 0 AND canceled_at IS NULL AND program_id IN (42, 43)
    AND received_at >= TIMESTAMP '2022-01-01' AND received_at <= TIMESTAMP '2022-09-30'
)
SELECT k.code, COUNT(*) AS contributions, CAST(SUM(v.amount) AS DECIMAL(38,2)) AS amount
FROM (SELECT DISTINCT contribution_id, code FROM contribution_codes
      WHERE code IN (1004993, 1004994, 1004995, 1004996, 1005012)) k
JOIN v ON v.contribution_id = k.contribution_id
GROUP BY k.code"""

CANCELED_MONEY_BY_MONTH_SQL = """
WITH c AS (
  SELECT DISTINCT contribution_id, amount, received_at, canceled_at FROM contributions
  WHERE canceled_at IS NOT NULL AND year(received_at) = 2022
),
d AS (
  SELECT month(received_at) AS m, amount,
    CAST(FLOOR(epoch_us(canceled_at) / 86400000000.0 - epoch_us(received_at) / 86400000000.0) AS INT) AS days
  FROM c
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY m ORDER BY days) AS pos,
             COUNT(*) OVER (PARTITION BY m) AS n FROM d)
SELECT CAST(m AS INT) AS received_month, COUNT(*) AS contributions,
  CAST(SUM(amount) AS DECIMAL(38,2)) AS amount,
  CAST(MIN(days) FILTER (WHERE pos >= CEIL(n / 2.0)) AS INT) AS median_days_to_cancel
FROM r GROUP BY m"""


def unmapped_unit_money(tables: Tables, rules: ReportRules) -> DataFrame:
    """Ordinary eligible money per unit that has no roll-up row, largest first.

    Such money reaches no root and so no report row; the list tells registry
    maintainers which missing units matter most.
    """
    credited = Pipeline(tables, rules).credited.where(F.col("unit_id").isNotNull())
    mapped = tables["unit_rollup"].select("unit_id").distinct()
    return (credited.join(mapped, "unit_id", "left_anti")
            .groupBy("unit_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("contribution_id").alias("contributions"),
                 F.countDistinct("credited_id").alias("parties"),
                 F.sum("amount").cast(MONEY).alias("amount"))
            .orderBy(F.desc("amount"), "unit_id"))


def display_contact_gaps(tables: Tables, rules: ReportRules) -> DataFrame:
    """Active affiliates with money but no display contact.

    Their report rows fall back to the credited parties' names, one row per
    party, so the affiliate appears split; adding a display contact fixes it.
    """
    spine = active_root_spine(tables, rules).select("root_id", "short_name", "state")
    audit = Pipeline(tables, rules).audit.where(F.col("root_id").isNotNull())
    contacts = tables["root_contacts"].select("root_id").distinct()
    money = audit.groupBy("root_id").agg(
        # parties without a name share a row of their own
        (F.countDistinct("credited_name") + F.max(F.col("credited_name").isNull().cast("int"))).alias("report_rows"),
        F.sum("total_contrib_amt").cast(MONEY).alias("total"))
    return (spine.join(money, "root_id", "inner")
            .join(contacts, "root_id", "left_anti")
            .select("root_id", "short_name", "state", "report_rows", "total"))


def _schema_check_sql() -> str:
    from tributary.sources.tables import SCHEMAS, type_name
    declared = ",\n    ".join(f"('{t}', '{f.name}', '{type_name(f.dataType)}')"
                              for t, s in SCHEMAS.items() for f in s.fields)
    tables = ", ".join(f"'{t}'" for t in SCHEMAS)
    return f"""
WITH declared(table_name, column_name, expected_type) AS (VALUES
    {declared}),
found AS (
  SELECT table_name, column_name,
    CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
         WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
         ELSE lower(data_type) END AS found_type
  FROM information_schema.columns WHERE table_name IN ({tables})
)
SELECT COALESCE(d.table_name, f.table_name) AS table_name,
  COALESCE(d.column_name, f.column_name) AS column_name, d.expected_type, f.found_type,
  COALESCE(d.expected_type = replace(f.found_type, 'timestamp_ntz', 'timestamp'), FALSE) AS ok
FROM declared d FULL JOIN found f ON d.table_name = f.table_name AND d.column_name = f.column_name"""


INPUT_SCHEMA_CHECK_SQL = _schema_check_sql()
