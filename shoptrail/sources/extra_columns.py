"""Schema evolution for columns outside a table's base schema."""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import DataType, StructField

from shoptrail.functions.value_types import common_type, widen_value
from shoptrail.operators.columns import quoted
from shoptrail.sources.files import Folder


class _ColumnMetadata(NamedTuple):
    name: str
    kind: str = "string"
    suffix: str = ""

    @property
    def stored_as(self) -> str:
        return self.name + self.suffix


class ExtraColumns:
    """Registry of extra column names and types, updated before writes to avoid reading footers.

    Adding a column or changing its type never rewrites a partition. If ``weight`` was ``bigint``
    and arrives as ``double``, new files store it as ``weight_double``, and reads merge both into
    one column of their common type. As in Spark, column names are case-insensitive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        lines = map(self._folder.first_line, self._folder.names())
        self._notes = defaultdict(list)
        for version in sorted(
            _ColumnMetadata(*map(unquote, line.split(" "))) for line in lines
        ):
            self._notes[version.name.lower()].append(version)

    def types(self) -> dict[str, str]:
        """Return the type each column is read as, keyed by lowercase name."""
        return {
            key: common_type(v.kind for v in versions)
            for key, versions in self._notes.items()
        }

    def stored_fields(self) -> list[StructField]:
        """Return the physical fields to read from the data files."""
        all_versions = (
            version for versions in self._notes.values() for version in versions
        )
        return [
            StructField(v.stored_as, DataType.fromDDL(v.kind)) for v in all_versions
        ]

    def values(self) -> list[Column]:
        """Return the logical columns, coalesced from ``stored_fields`` and sorted by name."""
        columns = []
        for key, dtype in sorted(self.types().items()):
            versions = self._notes[key]
            widened_cols = (
                widen_value(col(quoted(v.stored_as)), v.kind, dtype) for v in versions
            )
            columns.append(coalesce(*widened_cols).alias(versions[0].name))
        return columns

    def register(self, df: DataFrame, base_columns: Sequence[str]) -> DataFrame:
        """Register the columns not in ``base_columns`` and rename them to their physical names."""
        base_names = {name.lower() for name in base_columns}
        return df.toDF(
            *(
                (
                    name
                    if name.lower() in base_names
                    else self._note(name, dtype, base_names).stored_as
                )
                for name, dtype in df.dtypes
            )
        )

    def _note(self, name: str, dtype: str, base_names: set[str]) -> _ColumnMetadata:
        known_versions = self._notes[name.lower()]
        if version := next((v for v in known_versions if v.kind == dtype), None):
            return version
        used_names = base_names | {
            v.stored_as.lower() for versions in self._notes.values() for v in versions
        }
        version = _ColumnMetadata(
            known_versions[0].name if known_versions else name, dtype
        )
        while version.stored_as.lower() in used_names:
            version = version._replace(suffix=f"{version.suffix}_{dtype}")
        file_name = hashlib.sha1(version.stored_as.lower().encode()).hexdigest()
        self._folder.write_line(file_name, " ".join(map(quote, version)))
        known_versions.append(version)
        return version
