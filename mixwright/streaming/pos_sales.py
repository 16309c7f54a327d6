"""Current state of point-of-sale lines, maintained from arriving batches or a stream.

The state table holds one row per (date, store, product): the line with the greatest
``load_ts`` (ties: greatest dollars, units, pounds, nulls lowest). It is partitioned by
the month of the sale's ISO week, so a batch rewrites only the months it touches
(dynamic partition overwrite) and late lines of any age land in their own partition.
The number of partitions follows the calendar span, not the data volume.

Merging is idempotent: re-applying a batch, repeating lines or moving batch boundaries
gives the same state. Progress (the last applied ``load_ts``) is written after every
batch, so a restarted job skips what it already applied. The streaming form keeps its
offsets in a checkpoint folder and writes each micro-batch idempotently, so a restarted
stream neither loses nor double-counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwright.functions.columns import iso_week_monday
from mixwright.plans.sales import POS_SCHEMA, read_pos_sales, split_pos_sales
from mixwright.session import job_dir, path_exists
from mixwright.sources.tables import write_parquet

KEY = ("date", "store_id", "product_id")
MEASURES = ("sales_dollars_value", "sales_units_value", "sales_lbs_value")
STATE_COLUMNS = ("date", "store_id", "product_id", *MEASURES, "load_ts")
WEEK = "week_start"
PART = "month"


def _clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_pos_sales(raw)


def latest_per_key(lines: DataFrame) -> DataFrame:
    """One row per (date, store, product) with the latest load's measures.

    ``max`` over a struct compares load_ts first, then the measures with nulls lowest;
    it aggregates map-side, so repeated and hot keys collapse before the shuffle.
    """
    best = F.max(F.struct("load_ts", *MEASURES)).alias("_m")
    g = lines.groupBy(PART, WEEK, *KEY).agg(best)
    return g.select(PART, WEEK, *KEY, *[F.col("_m")[c].alias(c) for c in MEASURES],
                    F.col("_m")["load_ts"].alias("load_ts"))


def _write_parts(df: DataFrame, path: str) -> None:
    """Replace the partitions present in ``df``, which may itself read ``path``: the old
    files go only once every new one is complete. Rebalancing gathers a month's rows into few
    files and cuts a large month into several tasks, without computing ``df`` twice."""
    (df.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(path))


def apply_batch(spark: SparkSession, state_dir: str, batch: DataFrame) -> DataFrame:
    """Merge cleaned lines into the state table and return the state of the months they touch.

    The months are listed first, as a list lets a scan skip the folders of all other months.
    """
    wk = iso_week_monday("date")
    b = batch.select(F.trunc(wk, "month").alias(PART), wk.alias(WEEK), *STATE_COLUMNS)
    if not path_exists(spark, state_dir):
        _write_parts(latest_per_key(b), state_dir)
        return spark.read.parquet(state_dir)
    touched = F.col(PART).isin([r[0] for r in b.select(PART).distinct().collect()])
    old = spark.read.parquet(state_dir).where(touched).select(PART, WEEK, *STATE_COLUMNS)
    _write_parts(latest_per_key(b.unionByName(old)), state_dir)
    return spark.read.parquet(state_dir).where(touched)


def weekly_totals(state: DataFrame) -> DataFrame:
    """Units, dollars, pounds (0 when all null) and line count per week and product."""
    return state.groupBy(PART, WEEK, "product_id").agg(
        F.coalesce(F.sum("sales_units_value"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("sales_dollars_value"), F.lit(0.0)).alias("dollars"),
        F.coalesce(F.sum("sales_lbs_value"), F.lit(0.0)).alias("lbs"),
        F.count("*").alias("lines"))


def _progress(spark: SparkSession, root: str):
    if not path_exists(spark, f"{root}/progress/_SUCCESS"):
        return None
    return spark.read.parquet(f"{root}/progress").collect()[0]["last_load_ts"]


def upsert_batches(spark: SparkSession, raw: DataFrame, root: str, n_batches: int = 2) -> DataFrame:
    """Apply ``raw`` lines in ``n_batches`` load_ts ranges, resuming after the last
    applied load_ts recorded under ``root``. Returns the state table."""
    good, bad = _clean(raw)
    write_parquet(bad, f"{root}/quarantine")
    qs = [i / n_batches for i in range(1, n_batches)]
    bounds = good.agg(F.percentile_approx("load_ts", qs, 10_000).alias("b"), F.max("load_ts").alias("mx")).collect()[0]
    edges = sorted(set((bounds["b"] or []) + [bounds["mx"]]))
    done = _progress(spark, root)
    lo = None
    for hi in edges:
        if hi is None or (done is not None and hi <= done):
            lo = hi
            continue
        part = good.where(F.col("load_ts") <= F.lit(hi))
        if lo is not None:
            part = part.where(F.col("load_ts") > F.lit(lo))
        apply_batch(spark, f"{root}/state", part)
        write_parquet(spark.createDataFrame([(hi,)], "last_load_ts timestamp_ntz"), f"{root}/progress")
        lo = hi
    return spark.read.parquet(f"{root}/state")


def pos_sales_upsert(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Current state of point-of-sale lines after merging all batches in load order."""
    root = job_dir(spark, "pos_sales_upsert", run_id)
    state = upsert_batches(spark, read_pos_sales(spark, data_dir), root)
    return state.select(*STATE_COLUMNS)


def pos_sales_stream_weekly(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Weekly sales totals per product kept up to date from a stream of lines.

    Each micro-batch quarantines malformed keys, merges its lines into the current-state
    table, then recomputes the weekly totals of the weeks it touched. Offsets live in the
    stream checkpoint; with ``availableNow`` the query processes what has arrived and stops.
    """
    root = job_dir(spark, "pos_sales_stream_weekly", run_id)
    state_dir, weekly_dir = f"{root}/state", f"{root}/weekly"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        sess = batch.sparkSession
        good, bad = _clean(batch)
        write_parquet(bad, f"{root}/quarantine/epoch={epoch}")
        _write_parts(weekly_totals(apply_batch(sess, state_dir, good)), weekly_dir)

    # The pattern admits a single file as well as a folder of part files. A batch takes many
    # files, since each batch rewrites the months that it touches.
    stream = (spark.readStream.schema(POS_SCHEMA).option("maxFilesPerTrigger", 256)
              .parquet(f"{data_dir}/pos_sales*.parquet"))
    q = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(weekly_dir).select(WEEK, "product_id", "units", "dollars", "lbs", "lines")


# Reference SQL: the current state (latest load per day, store and product) and its
# weekly totals, computed in one pass over the whole table.
CURRENT_STATE_SQL_BODY = """
WITH c AS (
  SELECT CAST(try_strptime(CAST(system_calendar_key_n AS VARCHAR), '%Y%m%d') AS DATE) AS date, *
  FROM pos_sales
  WHERE regexp_full_match(CAST(system_calendar_key_n AS VARCHAR), '[0-9]{8}')
    AND try_strptime(CAST(system_calendar_key_n AS VARCHAR), '%Y%m%d') IS NOT NULL AND system_calendar_key_n <> 19000101
), s AS (
  SELECT date, store_id, product_id, sales_dollars_value, sales_units_value, sales_lbs_value, load_ts
  FROM c
  QUALIFY row_number() OVER (PARTITION BY date, store_id, product_id
                             ORDER BY load_ts DESC, sales_dollars_value DESC NULLS LAST,
                                      sales_units_value DESC NULLS LAST, sales_lbs_value DESC NULLS LAST) = 1
)
"""

POS_SALES_UPSERT_SQL = CURRENT_STATE_SQL_BODY + "SELECT * FROM s"

POS_SALES_STREAM_WEEKLY_SQL = CURRENT_STATE_SQL_BODY + """
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, product_id,
       CAST(coalesce(sum(sales_units_value), 0) AS BIGINT) AS units,
       coalesce(sum(sales_dollars_value), 0) AS dollars, coalesce(sum(sales_lbs_value), 0) AS lbs,
       count(*) AS lines
FROM s GROUP BY ALL
"""
