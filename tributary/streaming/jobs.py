"""Streaming jobs: report figures kept current while rows arrive.

Each job reads one input as a stream (files in arrival order), joins it to
static inputs, keeps its running aggregate in Spark's checkpointed state
store and, after every micro-batch, writes the finished figures as a new
version of an output folder (see :mod:`tributary.sinks.store`).  A restart
resumes from the checkpoint: no row is lost or counted twice, and a repeated
micro-batch only writes another identical version.

Aggregates run in complete output mode because their results feed steps that
are not incremental (de-duplication of aggregated rows, rounding of
averages); the state they hold is one row per aggregation key, which is
bounded by parties, days or locals, not by the rows streamed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.dates import DAY_MICROS, micros_between
from tributary.functions.measures import MONEY, plain_sums
from tributary.operators.eligibility import eligible_rows, valid_contribution
from tributary.operators.totals import (
    audit_rows, branch_rows, branch_totals, merge_rows, rooted_rows,
)
from tributary.operators.trailing import LOCAL_KEYS, expand_to_as_of, keep_observation
from tributary.functions.dates import month_index
from tributary.rules import ReportRules
from tributary.session import JOB_CONF
from tributary.sinks.store import read_latest, write_version
from tributary.sources.tables import SCHEMAS, load_tables, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Files of one input in the order they were modified.

    Every micro-batch reads the static inputs and writes all figures anew, so all
    files that arrived since the last run form one, unless ``files_per_batch`` limits it.
    A table kept as a single file is addressed by a glob that matches just
    that file, since a file stream watches a directory or a pattern.
    """
    path = table_path(folder, name)
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(df: DataFrame, checkpoint: str, on_batch, mode: str = "complete") -> None:
    """Process all that has arrived, with the state on disk unless the session names another store."""
    conf = df.sparkSession.conf
    chosen = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, chosen or JOB_CONF[STATE_STORE])
    try:
        query = (df.writeStream.outputMode(mode)
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(on_batch)
                 .trigger(availableNow=True)
                 .start())
    finally:
        if chosen is None:
            conf.unset(STATE_STORE)
    query.awaitTermination()


def _versioned_writer(output: str, finish):
    def on_batch(batch: DataFrame, epoch: int) -> None:
        write_version(finish(batch), output, {})
    return on_batch


# -- year-to-date money per root --------------------------------------------

def root_totals_from_branches(groups: DataFrame, rollup: DataFrame, rules: ReportRules) -> DataFrame:
    """Per-root report totals from branch-aggregated rows (one batch of the stream's state)."""
    audit = audit_rows(merge_rows(rooted_rows(groups, rollup, rules), rules), rules)
    keep = [b.name for b in rules.buckets] + ["federal_contrib_amt", "nonfederal_contrib_amt",
                                              "total_contrib_amt"]
    return audit.where(F.col("root_id").isNotNull()).groupBy("root_id").agg(*plain_sums(keep))


def root_totals_stream(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
                       rules: ReportRules, files_per_batch: int | None = None) -> DataFrame:
    """Keep year-to-date totals per corrected root current as contributions arrive.

    Exact repeats of a contribution row are dropped by a streaming
    de-duplication.  It has no watermark, so order or delay of arrival changes
    nothing, and no empty micro-batch reads the static inputs again to advance one.
    """
    tables = load_tables(spark, input_folder)
    # the state is keyed by the received time with time zone; the cast keeps the instant
    stream = (read_stream(spark, input_folder, "contributions", files_per_batch)
              .where(valid_contribution(F.col("amount"), rules, rules.period))
              .withColumn("received_event", F.col("received_at").cast("timestamp"))
              .dropDuplicates(["contribution_id", "received_event"])
              .drop("received_event"))
    eligible = eligible_rows(tables.replace(contributions=stream), rules, deduplicated=True)
    groups = branch_totals(branch_rows(eligible, tables["unit_rollup"], rules), rules)
    rollup = tables["unit_rollup"]
    _run(groups, checkpoint, _versioned_writer(
        output, lambda batch: root_totals_from_branches(batch, rollup, rules)))
    return read_latest(spark, output, [])


# -- arrival lateness ------------------------------------------------------------

def lag_band(received: "F.Column", created: "F.Column") -> "F.Column":
    lag = micros_between(received, created)
    return (F.when(lag < F.lit(7 * DAY_MICROS), F.lit("within_7_days"))
            .when(lag < F.lit(60 * DAY_MICROS), F.lit("within_60_days"))
            .otherwise(F.lit("later")))


def late_arrival_monitor_stream(spark: SparkSession, input_folder: str, output: str,
                                checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Contributions and money per arrival day and lateness band, kept current.

    Repeats may arrive at any time, so the ids seen are kept without a watermark.
    """
    stream = (read_stream(spark, input_folder, "contributions", files_per_batch)
              .dropDuplicates(["contribution_id", "created_at"]))
    groups = (stream.groupBy(F.to_date("created_at").alias("created_date"),
                             lag_band(F.col("received_at"), F.col("created_at")).alias("lag_band"))
              .agg(F.count(F.lit(1)).alias("n_contributions"),
                   F.sum("amount").cast(MONEY).alias("amount")))
    _run(groups, checkpoint, _versioned_writer(output, lambda batch: batch))
    return read_latest(spark, output, [])


# -- membership size -------------------------------------------------------------

def trailing_size_stream(spark: SparkSession, input_folder: str, output: str, checkpoint: str,
                         rules: ReportRules, as_of: dt.date | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Root sizes at ``as_of`` kept current as monthly observations arrive."""
    as_of = as_of or rules.as_of
    tables = load_tables(spark, input_folder)
    obs = read_stream(spark, input_folder, "observations", files_per_batch)
    flags = tables["observation_flags"].select("observation_id", "flag_id")
    pairs = (obs.join(flags, "observation_id", "left")
             .where(keep_observation(F.col("quantity"), F.col("flag_id"), rules))
             .withColumn("obs_index", month_index(F.col("obs_year"), F.col("obs_month"))))
    pairs = expand_to_as_of(pairs, [as_of], rules)
    locals_ = tables["locals"].select("local_id", "unit_id", "local_name", "customer_ref")
    rollup = tables["unit_rollup"].select("unit_id", "root_id")
    groups = (pairs.join(locals_, "local_id", "left").join(rollup, "unit_id", "left")
              .groupBy(*LOCAL_KEYS)
              .agg(F.sum(F.col("quantity").cast("double")).alias("total"),
                   F.count("quantity").alias("n")))

    def finish(batch: DataFrame) -> DataFrame:
        avg = F.ceil(F.col("total") / F.col("n")).cast("bigint")
        return (batch.select("root_id", F.when(F.col("n") > 0, avg).alias("trailing_average"))
                .groupBy("root_id")
                .agg(F.coalesce(F.sum("trailing_average"), F.lit(0)).cast("bigint").alias("trailing_size")))

    _run(groups, checkpoint, _versioned_writer(output, finish))
    return read_latest(spark, output, [])


LATE_ARRIVAL_MONITOR_STREAM_SQL = """
SELECT CAST(created_at AS DATE) AS created_date,
  CASE WHEN epoch_us(created_at) - epoch_us(received_at) < 7 * 86400000000 THEN 'within_7_days'
       WHEN epoch_us(created_at) - epoch_us(received_at) < 60 * 86400000000 THEN 'within_60_days'
       ELSE 'later' END AS lag_band,
  COUNT(DISTINCT contribution_id) AS n_contributions, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount
FROM (SELECT DISTINCT * FROM contributions) c GROUP BY 1, 2"""
