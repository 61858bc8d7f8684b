"""The raw zone stores requested files, decompressed but otherwise unmodified, in one folder per dataset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staymart.functions import file_names
from staymart.functions.expressions import literal, named_columns, over, bind_value
from staymart.sources import deliveries as delivered
from staymart.sources import manifest as manifests
from staymart.sources import storage
from staymart.sources.tables import PartitionedTable
from staymart.tasks.unpacking import extract_files

_REPORT_SCHEMA = """file_name STRING, url STRING, dataset STRING, status STRING, delivery_id BIGINT,
    unpacked_bytes BIGINT, target STRING, run INT"""

_UNPACKED_NAME = r"regexp_replace(file_name, r'\.gz\z', '')"

# Characters to percent-encode in stored names: those that are invalid in a path or allow path traversal,
# and the leading characters that hide a file from Spark.
_NAME_ESCAPES = {
    "%": "%25",
    "/": "%2F",
    ":": "%3A",
    r"\x00": "%00",
    r"\A\.": "%2E",
    r"\A_": "%5F",
}

# If both x.csv and x.csv.gz are requested, the archive is extracted into this subfolder.
_NAME_COLLISION_FOLDER = "unpacked"

# Longer names are shortened to a prefix, hash and suffix. The reports map them back to the full name.
_MAX_FILE_NAME_LENGTH = 255


@dataclass(frozen=True)
class RawZone:
    """Stores raw files in ``{folder}/{dataset}/`` and extraction reports in ``{folder}/_reports/``."""

    spark: SparkSession
    folder: str

    def extract(self, manifest: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Extract the latest delivery of each requested file into its dataset folder, and return the ``report``.

        A failed file does not block the others. Previously processed deliveries are skipped, and raw
        files that already have the correct content are not rewritten.
        """
        run = storage.get_last_run_number(self.spark, self._skipped_rows_folder) + 1
        manifests.find_skipped_rows(manifest).write.parquet(
            f"{self._skipped_rows_folder}/run={run}"
        )
        latest = delivered.get_latest(deliveries).select("file_name", "delivery_id")
        requests = storage.materialized(
            manifests.build_requests(manifest).join(latest, "file_name", "left"),
            "requests",
        )
        extracted = self._extracted(
            self._with_targets(requests.filter("delivery_id IS NOT NULL")), deliveries
        )
        status = "CASE WHEN delivery_id IS NULL THEN 'missing' WHEN unpacked_bytes IS NULL THEN 'corrupt' ELSE 'ok' END"
        report = requests.join(extracted, "file_name", "left").selectExpr(
            "*", f"{status} AS status"
        )
        report.write.parquet(f"{self._requests.folder}/run={run}")
        return self.report()

    def report(self) -> DataFrame:
        """Return the latest run's requests with their ``status`` (ok, missing or corrupt) and ``target``."""
        return self._requests.read(
            [(str(storage.get_last_run_number(self.spark, self._requests.folder)),)]
        ).drop("run")

    def requested_files(self) -> DataFrame:
        """Return the latest run's files with their ``status`` and the ``raw_name`` used in ``csv_files``."""
        return (
            self.report()
            .selectExpr(
                "file_name", "status", f"{_raw_name_expr('target')} AS raw_name"
            )
            .distinct()
        )

    def csv_files(self) -> DataFrame:
        """List all CSV files in the raw zone as deliveries. A missing dataset folder is treated as empty.

        If a file's latest delivery was corrupt, stale content from an earlier one must not be loaded. Such a file is
        listed with a null path, which makes it unreadable.
        """
        stored_name = "substring_index(path, '/', -1)"
        original_name = f"coalesce(file_name, try_url_decode(replace({stored_name}, '+', '%2B')), {stored_name})"
        is_corrupt = "delivery_id IS NOT NULL AND unpacked_bytes IS NULL"
        return (
            delivered.scan_folder(self.spark, self.folder)
            .selectExpr("path", "landed_at", "delivery_id AS stored_id")
            .join(
                self._last_attempts().withColumnRenamed("target", "path"),
                "path",
                "full",
            )
            .filter(
                f"endswith(path, '.csv') AND (stored_id IS NOT NULL OR {is_corrupt})"
            )
            .selectExpr("* EXCEPT (file_name)", f"{original_name} AS file_name")
            .selectExpr(
                f"if({is_corrupt}, delivery_id, stored_id) AS delivery_id",
                f"{_raw_name_expr('path')} AS file_name",
                "landed_at",
                f"if({is_corrupt}, NULL, path) AS path",
            )
        )

    def _extracted(self, files: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Return each file's ``target`` and ``unpacked_bytes``, extracting it unless a prior result is still valid."""

        def unpack_files(pending: DataFrame) -> DataFrame:
            schema = "file_name STRING, target STRING, unpacked_bytes BIGINT"
            return delivered.with_content(pending, deliveries).mapInArrow(
                extract_files, schema
            )

        if not storage.exists(self.spark, self._requests.folder):
            return unpack_files(files)
        existing_files = delivered.scan_folder(self.spark, self.folder).selectExpr(
            "path AS target", "length"
        )
        prior = files.join(self._last_attempts(), files.columns).join(
            existing_files, "target", "left"
        )
        processed = storage.materialized(
            prior.filter("unpacked_bytes IS NULL OR unpacked_bytes = length"),
            "extracted",
        )
        newly_extracted = unpack_files(files.join(processed, files.columns, "anti"))
        return newly_extracted.union(processed.select(*newly_extracted.columns))

    def _last_attempts(self) -> DataFrame:
        """Return the delivery and ``unpacked_bytes`` of the latest extraction attempt for each ``target``."""
        attempts = self._requests.read().filter("target IS NOT NULL").groupBy("target")
        latest = attempts.agg(
            *named_columns(
                last="max_by(struct(file_name, delivery_id, unpacked_bytes), run)"
            )
        )
        return latest.select("target", "last.*")

    @property
    def _requests(self) -> PartitionedTable:
        schema = StructType.fromDDL(_REPORT_SCHEMA)
        return PartitionedTable(
            self.spark, f"{self.folder}/_reports/requests", schema, ["run"]
        )

    @property
    def _skipped_rows_folder(self) -> str:
        return f"{self.folder}/_reports/skipped_manifest_rows"

    def _with_targets(self, requests: DataFrame) -> DataFrame:
        """Return one row per requested file with its ``target`` extraction path."""
        name = _UNPACKED_NAME
        for pattern, replacement in _NAME_ESCAPES.items():
            name = f"regexp_replace({name}, {literal(pattern)}, '{replacement}')"
        shortened = "concat_ws('~', left(name, 32), sha2(name, 256), right(name, 8))"
        name = bind_value(
            name,
            "name",
            f"if(octet_length(name) > {_MAX_FILE_NAME_LENGTH}, {shortened}, name)",
        )
        root = literal(storage.qualify_path(self.spark, self.folder))
        has_collision = f"{file_names.is_archive('file_name')} AND count(*) {over(['stored_name'])} > 1"
        target = f"concat_ws('/', {root}, dataset, if({has_collision}, '{_NAME_COLLISION_FOLDER}', NULL), stored_name)"
        return (
            requests.groupBy("file_name", "delivery_id")
            .agg(*named_columns(dataset="min(dataset)", stored_name=name))
            .selectExpr("file_name", "delivery_id", f"{target} AS target")
        )


def _raw_name_expr(path: str) -> str:
    """Build SQL for the name used to load the ``file_name`` stored at ``path``, adding a suffix on name collisions."""
    has_collision = f"substring_index(substring_index({path}, '/', -2), '/', 1) = '{_NAME_COLLISION_FOLDER}'"
    return f"concat({_UNPACKED_NAME}, if({has_collision}, '.gz.csv', ''))"
