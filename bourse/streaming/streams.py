"""Structured Streaming jobs over landed fetches and the fetch log.

Each job reads its table as a file stream and commits progress to a
checkpoint folder, so a restarted query resumes after the last committed
micro-batch. Sinks are idempotent per batch:

* current bars are upserted with :func:`bourse.plans.current_table.merge`
  (newest delivery wins, so replaying a batch changes nothing);
* silver rows from each company's first changed date on, and the months
  of market-daily touched by a batch, are recomputed from the current bars,
  never adjusted by deltas, so a replay cannot double count;
* the per-ticker fetch tally is a stateful streaming aggregation whose state
  lives in the checkpoint, written out whole each batch.

Jobs run with ``availableNow`` triggers: they process everything present and
stop, which is how a scheduled incremental job runs; the same code runs
continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import schema
from bourse.functions.columns import percent_of, trade_month
from bourse.operators.current import restrict_to_listed
from bourse.operators.enrich import typed_bars
from bourse.plans import current_table
from bourse.plans.refresh import read_silver, refresh_with
from bourse.plans.partition_swap import finish_replacements, replace_partitions
from bourse.plans.workspace import is_complete, is_dir, new_run_dir
from bourse.sources import tables


def folder_stream(spark: SparkSession, path: str, struct, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``path`` as a stream, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(struct)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, struct,
                 max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream.

    A table stored as a folder of Parquet files is streamed file by file; a
    table stored as a single ``<name>.parquet`` file is picked out of its
    folder with a file-name filter.
    """
    path = tables.table_path(tables_dir, name)
    if is_dir(spark, path):
        return folder_stream(spark, path, struct, max_files)
    reader = spark.readStream.schema(struct).option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(tables_dir)


def bar_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Landed bar rows as a stream."""
    return table_stream(spark, tables_dir, "bar_fetches", schema.BAR_FETCHES_SCHEMA, max_files)


def run_batches(stream: DataFrame, checkpoint: str, batch_fn, output_mode: str = "append") -> None:
    q = (stream.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(batch_fn)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def maintain_latest_bars(spark: SparkSession, source: DataFrame, table: str) -> DataFrame:
    """Upsert every micro-batch of ``source`` into the current-bars table at ``table``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        current_table.merge(spark, batch, table, skip_merged_fetches=False)
    run_batches(source, f"{table}/_checkpoint", upsert)
    return current_table.current_bars(spark, table)


def stream_latest_bars(spark: SparkSession, tables_dir: str,
                       table: str | None = None) -> DataFrame:
    """Keep a current-bars table up to date from the landed-bars stream."""
    table = table or new_run_dir(spark, "stream_latest_bars")
    return maintain_latest_bars(spark, bar_stream(spark, tables_dir),
                                table)


def fetch_status_counts(log: DataFrame) -> DataFrame:
    """Per ticker: attempts, attempts by status and the latest start."""
    status = F.col("status")
    return log.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("attempts"),
        *[F.count_if(status == s).alias(s) for s in ("ok", "empty", "error", "running")],
        F.max("started_at").alias("last_started_at"),
    )


def maintain_fetch_status(spark: SparkSession, source: DataFrame, table: str) -> DataFrame:
    """Stateful tally of a fetch-log stream; the full tally is rewritten each batch."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/status")
    run_batches(fetch_status_counts(source), f"{table}/_checkpoint", publish, "complete")
    return spark.read.parquet(f"{table}/status")


def stream_fetch_status(spark: SparkSession, tables_dir: str,
                        table: str | None = None) -> DataFrame:
    """Running per-ticker tally of fetch attempts by status from the fetch-log stream."""
    table = table or new_run_dir(spark, "stream_fetch_status")
    source = table_stream(spark, tables_dir, "fetch_log", schema.FETCH_LOG_SCHEMA)
    return maintain_fetch_status(spark, source, table)


def _daily_for_months(spark: SparkSession, table: str, months: list[int],
                      universe: DataFrame) -> DataFrame:
    cur = current_table.read_current(spark, table).where(F.col("part").isin(months))
    listed = typed_bars(restrict_to_listed(cur.drop("part"), universe))
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return listed.groupBy("trade_date").agg(
        F.avg(percent_of(h - lo, o)).cast(schema.DAILY_MEAN).alias("avg_volatility_pct"),
        F.avg(percent_of(c - o, o)).cast(schema.DAILY_MEAN).alias("avg_daily_pct_change"),
    ).withColumn("part", trade_month())


def maintain_market_daily(spark: SparkSession, source: DataFrame, table: str,
                          universe: DataFrame) -> DataFrame:
    """Market-daily averages kept current from a landed-bars stream.

    Current bars are stored by trade month; each batch recomputes the daily
    averages of the months it touched from the current bars and replaces
    those months of the daily table.
    """
    daily_path = f"{table}/market_daily"
    # Market-daily rows only depend on row-level silver values (change and
    # volatility), so no company history is needed: the month holds all inputs.

    def upsert(batch: DataFrame, batch_id: int) -> None:
        months = current_table.merge(spark, batch, table, skip_merged_fetches=False)
        if not months:
            return
        replace_partitions(spark, _daily_for_months(spark, table, months, universe), daily_path)

    run_batches(source, f"{table}/_checkpoint", upsert)
    finish_replacements(spark, daily_path)
    if not is_complete(spark, daily_path):
        return spark.createDataFrame([], "trade_date date, avg_volatility_pct decimal(38,10), "
                                         "avg_daily_pct_change decimal(38,10)")
    return spark.read.parquet(daily_path).drop("part")


def stream_market_daily(spark: SparkSession, tables_dir: str,
                        table: str | None = None) -> DataFrame:
    """Market-wide daily averages kept current while bars stream in, revisions included."""
    table = table or new_run_dir(spark, "stream_market_daily")
    source = bar_stream(spark, tables_dir)
    return maintain_market_daily(spark, source, table, tables.universe(spark, tables_dir))


def maintain_silver_panel(spark: SparkSession, source: DataFrame, table: str,
                          universe: DataFrame, company_info: DataFrame) -> DataFrame:
    """Silver panel kept current from a landed-bars stream.

    Each batch is merged into the current bars; every affected company's
    silver rows are recomputed from its first changed date on (with the rows
    before it as frame context), so a late or revised bar updates every frame
    that contains it.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        refresh_with(spark, table, batch, universe, company_info,
                     skip_merged_fetches=False)

    run_batches(source, f"{table}/_checkpoint", upsert)
    return read_silver(spark, table)


def stream_silver_panel(spark: SparkSession, tables_dir: str,
                        table: str | None = None) -> DataFrame:
    """Maintain the silver panel as landed fetches stream in."""
    table = table or new_run_dir(spark, "stream_silver_panel")
    source = bar_stream(spark, tables_dir)
    return maintain_silver_panel(spark, source, table, tables.universe(spark, tables_dir),
                                 tables.company_info(spark, tables_dir))
