"""The run ledger: an append-only Parquet folder of run events, folded into run records.

Every run writes a ``put`` event when it starts (status ``running``) and an
``update`` event when it finishes. Events are never rewritten, so the history
survives every run; the current record of a run is a fold of its events:

* ``status, message, written, errors, updated_at`` come from the run's last
  event ordered by ``updated_at``, an update beating a put in the same second,
  then the larger ``event_id``;
* ``seasons, created_at`` come from the run's first put by ``event_id``, null
  when it has none.

The fold is a grouped ``max_by`` / ``min_by`` over ordering keys, so it
aggregates map-side before shuffling (a run with a third of all events costs
one partial row per task) and is associative: folding partial folds gives the
same record, which is what the stored state table relies on.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonlake.functions.keys import REGISTERED_DATASETS, written_entry_parts
from seasonlake.functions.messages import RUNNING_MESSAGE, running_message
from seasonlake.functions.times import epoch_utc_date
from seasonlake.operators.append_log import AppendLog
from seasonlake.operators.listing import list_partitions

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("job_id", T.StringType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("message", T.StringType(), False),
        T.StructField("written", T.ArrayType(T.StringType()), False),
        T.StructField("errors", T.ArrayType(T.StringType()), False),
        T.StructField("seasons", T.ArrayType(T.IntegerType()), True),
        T.StructField("created_at", T.LongType(), True),
        T.StructField("updated_at", T.LongType(), False),
    ]
)

STATE_COLUMNS = ["job_id", "status", "message", "written", "errors", "seasons", "created_at", "updated_at"]


class Ledger:
    """Append-only event folder at ``path``; any number of writers, each with its own ``Ledger``."""

    def __init__(self, spark: SparkSession, path: str, clock=time.time):
        self.spark = spark
        self.path = path
        self.clock = clock
        self.log = AppendLog(spark, path, LEDGER_SCHEMA, "event_id")

    def events(self) -> DataFrame:
        return self.log.rows()

    def now(self) -> int:
        return int(self.clock())

    def append(self, events: DataFrame) -> None:
        """Add events that bring their own ids, such as a restored history; existing files are never rewritten."""
        self.log.append(events)

    def add(self, events: DataFrame, order: Sequence[Column | str]) -> None:
        """Add events under new ids that grow with ``order``; a column ``event_id`` of theirs may be part of it."""
        self.log.add(events, order)

    def _append_row(self, row: tuple) -> None:
        # One event as literals over a one-row range: planned and written in the JVM alone.
        row = (self.log.take_ids(1), *row)
        values = [
            F.array(*[F.lit(x) for x in v]).cast(f.dataType) if isinstance(v, list) else F.lit(v).cast(f.dataType)
            for v, f in zip(row, LEDGER_SCHEMA.fields)
        ]
        self.log.append(self.spark.range(0, 1, 1, 1).select(*[v.alias(f.name) for v, f in zip(values, LEDGER_SCHEMA.fields)]))

    def record_start(self, job_id: str, seasons: Sequence[int], at: int | None = None) -> None:
        at = self.now() if at is None else at
        self._append_row(
            (job_id, "put", "running", running_message(len(seasons)), [], [], list(seasons), at, at)
        )

    def record_finish(
        self,
        job_id: str,
        status: str,
        message: str,
        written: Sequence[str],
        errors: Sequence[str],
        at: int | None = None,
    ) -> None:
        at = self.now() if at is None else at
        self._append_row(
            (job_id, "update", status, message, list(written), list(errors), None, None, at)
        )

    def state(self) -> DataFrame:
        return run_state(self.events())


def keyed_events(events: DataFrame) -> DataFrame:
    """Events as partial folds: each carries the keys that decide which event wins."""
    is_put = F.col("op") == "put"
    return events.select(
        "job_id",
        F.struct("status", "message", "written", "errors", "updated_at").alias("_last"),
        F.struct(
            "updated_at",
            (F.col("op") == "update").cast("int").alias("is_update"),
            "event_id",
        ).alias("_last_key"),
        F.when(is_put, F.struct("seasons", "created_at")).alias("_put"),
        F.when(is_put, F.col("event_id")).alias("_put_key"),
    )


def fold_keyed(keyed: DataFrame) -> DataFrame:
    """Combine partial folds per job; associative and idempotent."""
    return keyed.groupBy("job_id").agg(
        F.max_by("_last", "_last_key").alias("_last"),
        F.max("_last_key").alias("_last_key"),
        F.min_by("_put", "_put_key").alias("_put"),
        F.min("_put_key").alias("_put_key"),
    )


def state_from_folded(folded: DataFrame) -> DataFrame:
    return folded.select(
        "job_id",
        F.col("_last.status").alias("status"),
        F.col("_last.message").alias("message"),
        F.col("_last.written").alias("written"),
        F.col("_last.errors").alias("errors"),
        F.col("_put.seasons").alias("seasons"),
        F.col("_put.created_at").alias("created_at"),
        F.col("_last.updated_at").alias("updated_at"),
    )


def run_state(events: DataFrame) -> DataFrame:
    """Current record of every run in the ledger, one row per ``job_id``."""
    return state_from_folded(fold_keyed(keyed_events(events)))


def get_run(events: DataFrame, job_id: str) -> DataFrame:
    """Zero or one row: the record of ``job_id`` (exact match; the filter reaches the scan)."""
    return run_state(events.where(F.col("job_id") == F.lit(job_id)))


def latest_run(events: DataFrame) -> DataFrame:
    """The most recently started run (greatest ``created_at``, ties to the greater ``job_id``)."""
    return (
        run_state(events)
        .where(F.col("created_at").isNotNull())
        .orderBy(F.desc("created_at"), F.desc("job_id"))
        .limit(1)
    )


def run_history(events: DataFrame) -> DataFrame:
    """Every started run with outcome, size and duration."""
    state = run_state(events).where(F.col("created_at").isNotNull())
    return state.select(
        "job_id",
        "status",
        epoch_utc_date(F.col("created_at")).alias("started_on"),
        # Sizes of null lists stay null whatever the session's ANSI setting.
        F.when(F.col("seasons").isNotNull(), F.size(F.array_distinct("seasons"))).cast("int").alias("n_seasons"),
        F.when(F.col("written").isNotNull(), F.size("written")).cast("int").alias("n_written"),
        F.when(F.col("errors").isNotNull(), F.size("errors")).cast("int").alias("n_errors"),
        F.when(F.col("status") != "running", F.col("updated_at") - F.col("created_at"))
        .cast("bigint")
        .alias("duration_s"),
    )


def stuck_runs(events: DataFrame, stale_after: int, as_of: int | None = None) -> DataFrame:
    """Runs still ``running`` more than ``stale_after`` seconds after they started."""
    if as_of is None:
        top = events.agg(F.max("updated_at")).first()[0]
        if top is None:
            return run_state(events).select("job_id", "created_at", "seasons", F.lit(0).cast("bigint").alias("age_s")).limit(0)
        as_of = int(top)
    age = F.lit(as_of).cast("bigint") - F.col("created_at")
    return (
        run_state(events)
        .where((F.col("status") == "running") & F.col("created_at").isNotNull() & (age > stale_after))
        .select("job_id", "created_at", "seasons", age.alias("age_s"))
    )


def _alternation(datasets: Sequence[str]) -> str:
    return "|".join(datasets)


def run_errors(events: DataFrame, datasets: Sequence[str] = REGISTERED_DATASETS) -> DataFrame:
    """One row per element of each run's error list, classed as purge, load or crash."""
    names = _alternation(datasets)
    purge_re = f"(?s)^purge ({names}): (.*)$"
    load_re = f"(?s)^({names}) season=([0-9]+): (.*)$"
    e = F.col("element")
    is_purge = e.rlike(purge_re)
    is_load = ~is_purge & e.rlike(load_re)
    season_text = F.regexp_extract(e, load_re, 2)
    return (
        run_state(events)
        .select("job_id", F.posexplode("errors").alias("pos", "element"))
        .select(
            "job_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.when(is_purge, "purge").when(is_load, "load").otherwise("crash").alias("kind"),
            F.when(is_purge, F.regexp_extract(e, purge_re, 1))
            .when(is_load, F.regexp_extract(e, load_re, 1))
            .alias("dataset"),
            F.when(is_load, season_text.try_cast("int")).alias("season"),
            F.when(is_purge, F.regexp_extract(e, purge_re, 2))
            .when(is_load, F.regexp_extract(e, load_re, 3))
            .otherwise(e)
            .alias("detail"),
        )
    )


def _written_partitions(
    events: DataFrame, datasets: Sequence[str], require_slash: bool
) -> DataFrame:
    """``job_id, updated_at, dataset, season``, once for each partition that a run wrote."""

    def parts(entry: F.Column) -> F.Column:
        dataset, season = written_entry_parts(entry, datasets, require_slash=require_slash)
        return F.struct(dataset.alias("dataset"), season.alias("season"))

    partitions = F.array_distinct(F.transform("written", parts))
    written = run_state(events).select("job_id", "updated_at", F.inline(partitions))
    return written.where(F.col("season").isNotNull())


def partition_last_written(events: DataFrame, datasets: Sequence[str] = REGISTERED_DATASETS) -> DataFrame:
    """Per dataset and season: the run that last wrote it, when, and how many runs did."""
    last = F.max(F.struct("updated_at", "job_id"))
    return (
        _written_partitions(events, datasets, require_slash=False)
        .groupBy("dataset", "season")
        .agg(last.alias("_last"), F.count("job_id").alias("n_runs"))
        .select(
            "dataset",
            "season",
            F.col("_last.job_id").alias("job_id"),
            F.col("_last.updated_at").alias("written_at"),
            "n_runs",
        )
    )


def ledger_anomalies(events: DataFrame) -> DataFrame:
    """Runs whose ledger history is irregular, with one flag per kind of irregularity."""
    is_put = F.col("op") == "put"
    is_update = F.col("op") == "update"
    # Starts have no second, so each job has one row with all of them, and one for every second with a finish.
    per_second = events.groupBy("job_id", F.when(is_update, F.col("updated_at")).alias("second")).agg(
        F.count_if(is_put).alias("n_put"),
        F.count_if(is_update).alias("n_update"),
        F.min(F.when(is_put, F.col("event_id"))).alias("first_put_id"),
        F.min(F.when(is_update, F.col("event_id"))).alias("first_update_id"),
        F.min_by("created_at", F.when(is_put, F.col("event_id"))).alias("created"),
    )
    started = F.max("created").over(Window.partitionBy("job_id"))
    flags = per_second.withColumn("in_first_second", F.col("second") == started).groupBy("job_id").agg(
        (F.sum("n_put") == 0).alias("missing_start"),
        (F.sum("n_update") == 0).alias("missing_finish"),
        (F.sum("n_put") > 1).alias("repeated_start"),
        F.coalesce(F.min("first_update_id") < F.min("first_put_id"), F.lit(False)).alias("finish_first"),
        F.coalesce(F.bool_or("in_first_second"), F.lit(False)).alias("same_second"),
    )
    any_flag = (
        F.col("missing_start")
        | F.col("missing_finish")
        | F.col("repeated_start")
        | F.col("finish_first")
        | F.col("same_second")
    )
    return flags.where(any_flag)


def run_duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of run time per final status (rank error about 1/accuracy)."""
    done = run_state(events).where(
        F.col("status").isin("success", "failed") & F.col("created_at").isNotNull()
    )
    d = (F.col("updated_at") - F.col("created_at")).cast("double")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (
        done.groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_runs"), q.alias("_q"))
        .select(
            "status",
            "n_runs",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def ledger_lake_reconcile(
    events: DataFrame,
    listing: DataFrame,
    bucket: str,
    datasets: Sequence[str] = REGISTERED_DATASETS,
    require_slash: bool = True,
) -> DataFrame:
    """Partitions the ledger says were written against those the bucket listing holds."""
    ledger_side = (
        _written_partitions(events, datasets, require_slash=require_slash)
        .groupBy("dataset", "season")
        .agg(F.max("updated_at").alias("last_written_at"))
        .withColumn("in_ledger", F.lit(True))
    )
    lake_side = (
        list_partitions(listing.where(F.col("bucket") == bucket), datasets)
        .where(F.col("season").isNotNull())
        .select("dataset", "season")
        .distinct()
        .withColumn("in_lake", F.lit(True))
    )
    return ledger_side.join(lake_side, ["dataset", "season"], "full").select(
        "dataset",
        "season",
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        F.coalesce("in_lake", F.lit(False)).alias("in_lake"),
        "last_written_at",
    )


def start_events(accepted: DataFrame, at: Column) -> DataFrame:
    """``put`` events, still without ids, for accepted requests with ``job_id`` and ``seasons`` columns."""
    return accepted.select(
        F.col("job_id"),
        F.lit("put").alias("op"),
        F.lit("running").alias("status"),
        F.format_string(RUNNING_MESSAGE.replace("{k}", "%d"), F.size("seasons")).alias("message"),
        F.array().cast("array<string>").alias("written"),
        F.array().cast("array<string>").alias("errors"),
        F.col("seasons"),
        at.alias("created_at"),
        at.alias("updated_at"),
    )
