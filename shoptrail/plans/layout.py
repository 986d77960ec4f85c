"""Storage layout of the batch jobs' tables under a single root directory."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType, TimestampType

from shoptrail import schemas
from shoptrail.sources.csv_days import CsvDays
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.sources.tables import DayTable, EventTypeTable, lake_table
from shoptrail.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Layout:
    """The tables under ``root``. Nothing is created until a job writes to it."""

    spark: SparkSession
    root: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Layout":
        """Return an empty layout in the shared scratch directory, for a trial run."""
        return cls(spark, new_scratch_path(spark, "trial"))

    def path(self, name: str) -> str:
        """Return the path of a table or report."""
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def lake(self) -> DayTable:
        """Typed, uncleaned events, partitioned by event date."""
        return lake_table(self.spark, self.path("lake"))

    @property
    def exports(self) -> CsvDays:
        """Daily CSV exports of the lake. Values may contain line breaks."""
        return CsvDays(self.spark, self.path("exports"), multiline=True, own_parts=True)

    @property
    def clean_events(self) -> EventTypeTable:
        """Clean events, partitioned by batch date and event type."""
        path = self.path("clean_events")
        return EventTypeTable(self.spark, path, schemas.CLEAN_EVENTS, ["etl_date"])

    @property
    def rejected_events(self) -> DayTable:
        """Events rejected during cleaning, with the reason, partitioned by batch date."""
        path = self.path("quarantine/events")
        return DayTable(
            self.spark, path, schemas.REJECTED_EVENTS, ["batch_date"], open_ended=True
        )

    @property
    def session_facts(self) -> DayTable:
        """Sessions ready for validation and loading, partitioned by batch date."""
        return DayTable(
            self.spark, self.path("session_facts"), schemas.SESSION_FACTS, ["etl_date"]
        )

    def staged_sessions(self, load_time: datetime) -> DayTable:
        """Return the session facts for loading, with ``loaded_at`` defaulting to ``load_time``.

        The default applies only to files without the column. Explicit nulls stay null and are
        rejected by the load.
        """
        default = f"TIMESTAMP '{load_time.isoformat()}'"
        schema = StructType(
            [field for field in schemas.SESSION_FACTS if field.name != "loaded_at"]
        )
        schema.add("loaded_at", TimestampType(), metadata={"EXISTS_DEFAULT": default})
        return DayTable(self.spark, self.session_facts.path, schema, ["etl_date"])

    @property
    def labelled_clean_events(self) -> EventTypeTable:
        """Clean events from multi-day batches, partitioned by batch label and event type."""
        path = self.path("labelled/clean_events")
        return EventTypeTable(
            self.spark, path, _with_string_etl_date(schemas.CLEAN_EVENTS), ["etl_date"]
        )

    @property
    def labelled_session_facts(self) -> DayTable:
        """Sessions from multi-day batches, partitioned by batch label."""
        path = self.path("labelled/session_facts")
        return DayTable(
            self.spark, path, _with_string_etl_date(schemas.SESSION_FACTS), ["etl_date"]
        )

    @property
    def warehouse(self) -> Warehouse:
        """Validated, typed sessions that are the source for all reports."""
        return Warehouse(self.spark, self.path("warehouse"))


def _with_string_etl_date(schema: StructType) -> StructType:
    return schemas.schema_of(**schemas.types_of(schema) | {"etl_date": StringType()})
