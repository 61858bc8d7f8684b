"""Parse the manifest of files expected for each city and snapshot."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from staymart.functions import file_names
from staymart.functions.expressions import named_columns
from staymart.sources.inputs import SCHEMAS

_BASE_URL = "trim(TRAILING '/' FROM base_url)"
_SKIP_REASON = f"""CASE WHEN coalesce(snapshot, '') = '' THEN 'no_snapshot' WHEN coalesce(name, '') = '' THEN 'no_name'
                    WHEN coalesce({_BASE_URL}, '') = '' THEN 'no_base_url' END"""


def from_settings(spark: SparkSession, settings: Mapping) -> DataFrame:
    """Build a manifest from parsed YAML or JSON: a ``snapshot`` date and ``cities`` with name, files and base_url."""
    snapshot = str(settings.get("snapshot") or "")
    rows = [
        (snapshot, city.get("name"), city.get("files"), city.get("base_url"))
        for city in settings.get("cities") or ()
    ]
    return spark.createDataFrame(rows, SCHEMAS["city_manifest"])


def find_skipped_rows(manifest: DataFrame) -> DataFrame:
    """Return the manifest rows missing a required field, with the skip reason in ``problem``."""
    return manifest.selectExpr("*", f"{_SKIP_REASON} AS problem").filter(
        "problem IS NOT NULL"
    )


def build_requests(manifest: DataFrame) -> DataFrame:
    """Build one row per distinct request, with its landing ``file_name``, source ``url`` and ``dataset``."""
    return (
        manifest.filter(f"{_SKIP_REASON} IS NULL")
        .selectExpr("*", "explode(array_compact(files)) AS file")
        .groupBy(
            *named_columns(
                file_name="concat_ws('_', name, snapshot, file)",
                url=f"concat_ws('/', {_BASE_URL}, snapshot, 'data', file)",
            )
        )
        .agg(*named_columns(dataset=f"min({file_names.infer_dataset('file')})"))
    )
