"""Structured Streaming jobs over monthly files as they land.

Every job takes a streaming DataFrame of street or outcome rows (with
``sourceFile``), a folder for its output and a checkpoint folder, and returns
the started ``StreamingQuery``. Progress and operator state live in the
checkpoint, so a stopped job restarts where it stopped.

Outputs are written so a replayed micro-batch changes nothing:

* append-only results go to Spark's file sink, whose commit log makes them
  exactly-once;
* keyed results are *upserted*: each micro-batch writes the rows whose keys
  changed into its own ``batchId=<n>`` partition (replacing that partition
  if the batch is replayed), and ``read_keyed_table`` returns, per key, the
  row of the latest batch.

A row's event time is the first day of its file month (the folder part of
``sourceFile``): files arrive month by month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crimelens.functions.columns import district_from_path, file_month, has_id, is_valid_month, month_number
from crimelens.operators.quality import validate_street_rows
from crimelens.schemas import SOURCE_FILE, STREET_COLUMNS
from crimelens.streaming.waiting import WaitingRows

# Outcomes may be filed up to fifteen months after their report; 470 days
# covers fifteen calendar months.
OUTCOME_HORIZON_DAYS = 470
OUTCOME_HORIZON = f"{OUTCOME_HORIZON_DAYS} days"


def with_event_time(rows: DataFrame, path_col: str = SOURCE_FILE) -> DataFrame:
    """Add ``eventTime``: the first day of the row's file month."""
    return rows.withColumn("eventTime", F.try_to_timestamp(F.concat(file_month(path_col), F.lit("-01")), F.lit("yyyy-MM-dd")))


# Keyed tables written batch by batch


def upsert_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's changed rows into its own partition of a keyed table."""
    (
        batch.withColumn("batchId", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batchId")
        .parquet(path)
    )


def read_keyed_table(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current rows of a keyed table: per key, the row of the latest batch."""
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c != "batchId"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.col("batchId")).alias("r")
    return rows.groupBy(*keys).agg(latest).select(*keys, "r.*").select(*cols)


def _start(
    frame: DataFrame, checkpoint: str, mode: str, sink: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None, available_now: bool = True,
) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").option("path", path).start()


def _keyed_sink(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, path)

    return sink


def stream_counts_by_district_type(
    street: DataFrame, path: str, checkpoint: str, path_col: str = SOURCE_FILE, available_now: bool = True
) -> StreamingQuery:
    """Running street-row counts per (district, crime type) for rows with an id."""
    counts = (
        street.where(has_id("crimeId"))
        .groupBy(district_from_path(path_col).alias("districtName"), "crimeType")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return _start(counts, checkpoint, "update", _keyed_sink(path), available_now=available_now)


def _valid_street(street: DataFrame) -> DataFrame:
    return street.where(has_id("crimeId") & is_valid_month("month"))


def stream_monthly_type_counts(
    street: DataFrame, path: str, late_path: str, checkpoint: str, max_lateness_months: int = 2,
    available_now: bool = True,
) -> StreamingQuery:
    """Rows per (month, crime type) in one-month event-time windows, late rows diverted.

    A row whose month is more than ``max_lateness_months`` before its file
    month is late: it goes to the side table at ``late_path`` instead of the
    counts. Whether a row is late depends on its own file alone, so files may
    land in any order and the counts need no watermark: their state is one row
    per month and type.
    """
    rows = _valid_street(street).withColumn(
        "lateBy", month_number(file_month(SOURCE_FILE)) - month_number("month")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        late = batch.where(F.col("lateBy") > max_lateness_months).drop("lateBy")
        late.withColumn("batchId", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batchId").parquet(late_path)

    side = _start(rows, checkpoint + "/late", "append", sink, available_now=available_now)
    counts = (
        rows.where(F.col("lateBy") <= max_lateness_months)
        .groupBy("month", "crimeType")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    main = _start(counts, checkpoint + "/counts", "update", _keyed_sink(path), available_now=available_now)
    return _Pair(main, side)


class _Pair:
    """Two streaming queries driven together."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def processAllAvailable(self) -> None:
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def stream_sliding_district_counts(
    street: DataFrame, path: str, checkpoint: str, path_col: str = SOURCE_FILE, available_now: bool = True
) -> StreamingQuery:
    """Street rows per district in three-month windows sliding by one month.

    Each row is sent to the three windows whose span holds its month
    (starting two, one and zero months before it); the window key is the
    start month text, exact for calendar months.
    """
    rows = _valid_street(street).select(
        district_from_path(path_col).alias("districtName"),
        F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("_back"),
        month_number("month").alias("_m"),
    )
    start = F.format_string("%04d-%02d", F.floor((F.col("_m") - F.col("_back")) / 12).cast("int"),
                            ((F.col("_m") - F.col("_back")) % 12 + 1).cast("int"))
    counts = rows.groupBy("districtName", start.alias("windowStart")).agg(F.count(F.lit(1)).alias("rows"))
    return _start(counts, checkpoint, "update", _keyed_sink(path), available_now=available_now)


def stream_dedup_street_rows(street: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct street row once, however far apart its copies arrive.

    The state holds 32 bytes for each distinct row seen, the SHA-256 of its
    values; use a RocksDB state store for large inputs. Null differs from an
    empty text, and -0.0 equals 0.0.
    """
    cols = STREET_COLUMNS + [SOURCE_FILE]
    doubles = [f.name for f in street.schema.fields if f.dataType.typeName() == "double"]
    # JSON names each value that is not null.
    values = F.to_json(F.struct(*[(F.col(c) + F.lit(0.0)).alias(c) if c in doubles else F.col(c) for c in cols]))
    rows = street.select(*cols, F.unhex(F.sha2(values, 256)).alias("digest")).dropDuplicates(["digest"]).drop("digest")
    return _start(rows, checkpoint, "append", path=path, available_now=available_now)


def stream_quarantine_street_rows(
    street: DataFrame, accepted_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate street rows as they arrive: accepted rows and the quarantine go to separate tables.

    Both tables are written per micro-batch into its own partition, so a
    replayed batch replaces its own output and nothing is lost or repeated.
    """
    checked = validate_street_rows(street)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for target, keep in ((accepted_path, True), (quarantine_path, False)):
                (
                    batch.where(F.col("accepted") == F.lit(keep))
                    .withColumn("batchId", F.lit(batch_id).cast("long"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batchId")
                    .parquet(target)
                )
        finally:
            batch.unpersist()

    return _start(checked, checkpoint, "append", sink, available_now=available_now)


def stream_latest_outcome_state(
    outcomes: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per crime id, the latest outcome month, its outcomes and the rows seen, upserted.

    The streaming aggregate keeps per id the set of (month, outcome text)
    pairs seen, bounded by months times outcome texts, and the row count;
    each micro-batch turns the changed ids into their latest state.
    """
    rows = outcomes.where(has_id("crimeId") & is_valid_month("month"))
    state = rows.groupBy("crimeId").agg(
        F.collect_set(F.struct("month", "outcomeType")).alias("seen"),
        F.count(F.lit(1)).alias("outcomeRows"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        latest = F.array_max(F.transform("seen", lambda x: x["month"]))
        current = batch.select(
            "crimeId",
            latest.alias("latestMonth"),
            F.array_sort(
                F.array_distinct(
                    F.transform(
                        F.filter("seen", lambda x: (x["month"] == latest) & x["outcomeType"].isNotNull()),
                        lambda x: x["outcomeType"],
                    )
                )
            ).alias("latestOutcomes"),
            F.col("outcomeRows").cast("long").alias("outcomeRows"),
        )
        upsert_batch(current, batch_id, path)

    return _start(state, checkpoint, "update", sink, available_now=available_now)


def stream_base_rows(
    street: DataFrame, outcomes: DataFrame, path: str, checkpoint: str, path_col: str = SOURCE_FILE,
    available_now: bool = True,
) -> StreamingQuery:
    """The base table built continuously by a left outer join of the two streams.

    Reports and outcomes are held for ``OUTCOME_HORIZON`` of event time on
    either side, so an outcome filed up to fifteen months after (or a re-issued
    report filed after) its partner still pairs. Files may land in any order
    within that time. A report is emitted without an outcome only when no
    outcome can still arrive. Rows are appended to a Parquet table, each
    micro-batch in its own ``batchId`` partition. The held rows lie in tables
    in the checkpoint folder (``crimelens/streaming/waiting.py``).

    Rows from folders that are no month, and rows more than the horizon older
    than the newest file, cannot take part. ``stream_set_aside`` keeps them,
    and ``crimelens.plans.revisions.rebuild_crimes`` puts them in.
    """
    day = F.unix_date(F.col("eventTime").cast("date")).alias("day")
    s = with_event_time(street, path_col).select(
        F.lit("street").alias("kind"), "crimeId", district_from_path(path_col).alias("districtName"),
        "latitude", "longitude", "crimeType", "lastOutcomeCategory", day,
    )
    o = with_event_time(outcomes).select(F.lit("outcome").alias("kind"), "crimeId", "outcomeType", day)
    waiting = WaitingRows(f"{checkpoint}/rows")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upsert_batch(waiting.add(batch, batch_id, OUTCOME_HORIZON_DAYS), batch_id, path)
        finally:
            batch.unpersist()

    rows = s.unionByName(o, allowMissingColumns=True)
    return _start(rows, f"{checkpoint}/progress", "append", sink, available_now=available_now)


def stream_set_aside(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the rows of one input stream that come too late for ``stream_base_rows``, or have no month.

    Run it beside the join, once for each of its two inputs. A row is set
    aside when its file month lies more than ``OUTCOME_HORIZON`` before the
    newest one seen up to then, its own micro-batch included. This covers all
    rows that the join leaves out, and may take in a few more.
    """
    months = [
        F.max(F.coalesce("eventTime", F.lit("0001-01-01").cast("timestamp"))).alias("newest"),
        F.min("eventTime").alias("oldest"),
        F.bool_or(F.col("eventTime").isNull()).alias("undated"),
    ]
    stored = "newest timestamp, oldest timestamp, undated boolean, batchId long"
    horizon = F.expr(f"INTERVAL {OUTCOME_HORIZON}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.agg(*months), batch_id, f"{path}/newest")
        so_far = batch.sparkSession.read.schema(stored).parquet(f"{path}/newest").where(F.col("batchId") <= batch_id)
        seen = so_far.agg(F.max("newest")).first()[0]
        too_old = F.col("oldest") < F.lit(seen) - horizon
        some_late = not so_far.where((F.col("batchId") == batch_id) & (F.col("undated") | too_old)).isEmpty()
        in_time = F.col("eventTime") >= F.lit(seen) - horizon
        late = batch.where(~F.coalesce(in_time, F.lit(False))).drop("eventTime")
        # Most files come in time, and their rows need no second look.
        upsert_batch(late if some_late else late.limit(0), batch_id, f"{path}/rows")

    return _start(with_event_time(rows), checkpoint, "append", sink, available_now=available_now)


def read_set_aside(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``stream_set_aside`` has kept at ``path``, perhaps none; ``schema`` is that of its input."""
    return spark.read.schema(schema).parquet(f"{path}/rows")
