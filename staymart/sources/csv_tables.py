"""Store cleaned tables as partitioned CSV, for tools that cannot read Parquet."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from staymart.schemas import Dataset, Kind
from staymart.sources.tables import Partition, PartitionedTable

# Gzip files are not splittable, so limit the number of rows per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}


class Dialect(Enum):
    """CSV quoting style. In both dialects an empty field means null."""

    QUOTED = "every field in quotes, with a backslash before quotes and backslashes"
    PLAIN = "quotes only where needed, and doubled inside a field"


@dataclass(frozen=True)
class CsvTable:
    """A table of UTF-8 CSV files with headers, stored in ``{folder}/city=.../snapshot_date=.../``.

    Set ``gzipped`` to compress the output. Reads support both compressed and uncompressed files.
    """

    spark: SparkSession
    folder: str
    dataset: Dataset
    dialect: Dialect = Dialect.QUOTED
    gzipped: bool = False

    @property
    def options(self) -> dict[str, str]:
        """Reader and writer options that round-trip all cleaned values losslessly."""
        quote_all = self.dialect is Dialect.QUOTED
        escape = "\\" if quote_all else '"'
        # Only PLAIN columns retain line breaks. Otherwise, disable multiLine so large files stay splittable.
        multi_line = Kind.PLAIN in self.dataset.cells.values()
        return {
            "header": "true",
            "lineSep": "\n",
            "multiLine": str(multi_line).lower(),
            "quoteAll": str(quote_all).lower(),
            "escape": escape,
            "charToEscapeQuoteEscaping": escape,
            # When skipping a pruned column, the parser mistakes some escapes for the end of the field.
            "columnPruning": "false",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "mode": "FAILFAST",
        }

    def write(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._table.write(df)

    def replace(self, df: DataFrame, partitions: Iterable[Partition]) -> None:
        """Overwrite ``partitions`` with ``df``, clearing any that receive no rows."""
        self._table.replace(df, partitions)

    def read(self) -> DataFrame:
        """Read the table with its declared schema, without cleaning it again. Malformed rows raise an error."""
        return self._table.read()

    @property
    def _table(self) -> PartitionedTable:
        options = self.options | (_GZIP_OPTIONS if self.gzipped else {})
        return PartitionedTable(
            self.spark,
            self.folder,
            self.dataset.schema,
            file_format="csv",
            options=options,
        )
