"""Streaming ingestion jobs that parse, clean and deduplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import schemas
from shoptrail.operators import bulk_lines, cleaning
from shoptrail.settings import Settings
from shoptrail.sources.tables import EventTypeTable
from shoptrail.streaming.base import StreamJob, cached, is_new_key, with_batch_time
from shoptrail.streaming.logs import DayLog, KeyedLog


class LakeIngest(StreamJob):
    """Ingests export lines into the lake, quarantining malformed lines rather than whole files."""

    input_schema = schemas.BULK_LINES

    def writers(self, rows: DataFrame) -> list[DataStreamWriter]:
        """Write to file sinks, whose commit logs prevent duplicate rows after a restart."""
        checked_df = bulk_lines.check_lines(rows)
        events_writer = bulk_lines.lake_events(checked_df).writeStream.partitionBy(
            "event_date"
        )
        bad_lines_writer = bulk_lines.bad_lines(checked_df).writeStream
        return [
            events_writer.format("parquet").option("path", f"{self.folder}/lake"),
            bad_lines_writer.format("parquet").option(
                "path", f"{self.folder}/bad_lines"
            ),
        ]

    def result(self) -> DataFrame:
        """Return the events ingested into the lake."""
        lake_df = self.spark.read.schema(schemas.LAKE_EVENTS).parquet(
            f"{self.folder}/lake"
        )
        return lake_df.select(*schemas.LAKE_EVENTS.names)

    def bad_lines(self) -> DataFrame:
        """Return the quarantined lines with their file name, line number and rejection reason."""
        schema = "file_name string, line_no long, reason string, line_text string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/bad_lines")


class CleanFeed(StreamJob):
    """Splits the raw feed into clean and rejected events and maintains daily counts of both."""

    input_schema = schemas.FEED_EVENTS

    _COUNTERS = ("raw_rows", "clean_rows", *cleaning.REJECTION_REASONS)

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        super().__init__(spark, folder)
        self.settings = settings
        self.clean = DayLog(
            spark,
            f"{folder}/clean_events",
            schemas.CLEAN_EVENTS,
            "etl_date",
            EventTypeTable,
        )
        self.rejected = DayLog(
            spark, f"{folder}/rejected_events", schemas.REJECTED_EVENTS, "batch_date"
        )
        schema = ", ".join(
            ["batch_date date", *(f"{name} long" for name in self._COUNTERS)]
        )
        self._counters = KeyedLog(spark, f"{folder}/counters", schema, ["batch_date"])

    def writers(self, rows: DataFrame) -> list[DataStreamWriter]:
        """Write all three tables from one query so they are consistent after each micro-batch."""
        return [rows.writeStream.foreachBatch(self._process)]

    def result(self) -> DataFrame:
        """Return daily raw and clean row counts, rejections by rule and the running drop rate."""
        return cleaning.with_drop_rate(
            self._counters.read(), self.settings.drop_rate_threshold
        )

    def _process(self, raw_df: DataFrame, batch_id: int) -> None:
        self.clean.write(cleaning.clean_events(raw_df, self.settings), batch_id)
        with cached(cleaning.rejected_events(raw_df, self.settings)) as rejected_df:
            self.rejected.write(rejected_df, batch_id)
            tagged_df = raw_df.selectExpr("batch_date", "'raw' AS reason").union(
                rejected_df.select("batch_date", "reason")
            )
            counts_df = tagged_df.groupBy("batch_date").agg(
                expr("count_if(reason = 'raw') AS raw_rows"),
                expr("sum(if(reason = 'raw', 1, -1)) AS clean_rows"),
                *(
                    expr(f"count_if(reason = '{name}') AS {name}")
                    for name in cleaning.REJECTION_REASONS
                ),
            )
            previous_df = self._counters.read(before=batch_id)
            sum_exprs = (expr(f"sum({name}) AS {name}") for name in self._COUNTERS)
            self._counters.write(
                counts_df.union(previous_df).groupBy("batch_date").agg(*sum_exprs),
                batch_id,
            )


class DedupeEvents(StreamJob):
    """Deduplicates events, regardless of how often or how late they are re-sent.

    Seen events are kept in the state store, so each micro-batch only looks up its own events.
    """

    input_schema = schemas.LAKE_EVENTS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._events = DayLog(
            spark, f"{folder}/events", schemas.LAKE_EVENTS, "event_date"
        )

    def writers(self, rows: DataFrame) -> list[DataStreamWriter]:
        """Append the previously unseen events of each micro-batch."""
        flagged_df = with_batch_time(rows).groupBy(*rows.columns).agg(is_new_key())
        new_events_df = flagged_df.filter("is_new").drop("is_new")
        return [
            new_events_df.writeStream.outputMode("update").foreachBatch(
                self._events.write
            )
        ]

    def result(self) -> DataFrame:
        """Return the deduplicated events."""
        return self._events.read()
