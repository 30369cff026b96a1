"""Validate uploaded export files and keep the accepted ones unmodified in the input store."""

import re
import secrets
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resow.sources.records import assemble_records, read_lines
from resow.sources.schemas import ExportKind
from resow.sources.tables import create_local_df
from resow.storage.files import read_file_head
from resow.storage.store import PartitionedTable, Store

CSV_NAME_PATTERN = r"(?i)\.csv\z"
YEAR_PATTERN = r"\A[0-9]{4}\z"
# Maximum number of bytes to scan for the header's line terminator.
HEADER_BYTES = 1 << 16


class ExportFile(NamedTuple):
    """Metadata for an accepted upload."""

    upload_id: int
    kind: str
    run_season: int
    header_line: str | None


class Exports(NamedTuple):
    """Export files, at most one per kind and run season, and a DataFrame of their lines."""

    files: Sequence[ExportFile]
    # Columns: upload_id, line_id, raw_line. May be streaming and may include other uploads' lines.
    lines: DataFrame

    @property
    def headers(self) -> DataFrame:
        schema = "upload_id bigint, kind string, run_season int, header_line string"
        return create_local_df(self.lines.sparkSession, self.files, schema)

    def only(self, *kinds: ExportKind) -> "Exports":
        """Filter the files to the given kinds."""
        kind_names = {kind.name for kind in kinds}
        return Exports(
            [file for file in self.files if file.kind in kind_names], self.lines
        )

    def own(self, lines: DataFrame) -> DataFrame:
        """Filter lines to these files, using a predicate that can be pushed down to the scan."""
        return lines.filter(
            F.col("upload_id").isin([file.upload_id for file in self.files])
        )

    def lines_with(self, file_metadata: DataFrame) -> DataFrame:
        """Join these files' lines with broadcast per-file metadata derived from ``headers``."""
        return self.own(self.lines).join(F.broadcast(file_metadata), "upload_id")


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add each upload's ``outcome`` and, unless it is rejected, its ``run_season``.

    The latest valid upload per kind and season is marked 'stored' and earlier ones 'replaced'.
    """
    file_name = F.col("file_name")
    year = F.col("input_year")
    rejection_reason = (
        F.when(file_name.isNull() | (file_name == ""), "no_file")
        .when(~file_name.rlike(CSV_NAME_PATTERN), "not_csv")
        .when(year.isNull() | ~year.rlike(YEAR_PATTERN), "no_season")
    )
    latest_first = Window.partitionBy("kind", "run_season").orderBy(
        F.desc("uploaded_at"), F.desc("upload_id")
    )
    dedup_outcome = F.when(F.row_number().over(latest_first) == 1, "stored").otherwise(
        "replaced"
    )
    return uploads.withColumn(
        "run_season", F.when(rejection_reason.isNull(), year.try_cast("int"))
    ).withColumn("outcome", F.coalesce(rejection_reason, dedup_outcome))


def get_accepted_exports(uploads: DataFrame, upload_lines: DataFrame) -> Exports:
    """Return the uploads that are neither rejected nor replaced."""
    accepted_df = validate_uploads(uploads).filter("outcome = 'stored'")
    return Exports(_collect_export_files(accepted_df), upload_lines)


def read_export_file(
    spark: SparkSession, path: str, kind: ExportKind, run_season: int
) -> Exports:
    """Read an export file as a header and one raw line per record, with a new random upload ID.

    Large files are read in parallel splits, even if quoted fields contain line breaks.
    """
    files = spark.read.text(path).inputFiles()
    if len(files) != 1:
        raise ValueError(f"{path} must be a single file")
    has_cr_line_end = re.match(
        rb"[^\r\n]*\r(?!\n)", read_file_head(spark, files[0], HEADER_BYTES)
    )
    line_end = "\r" if has_cr_line_end else "\n"
    lines = read_lines(spark, path, line_end)
    header_row = lines.filter("line_id = 0").first()
    header = header_row and header_row.raw_line.removesuffix(b"\r").decode(
        kind.encoding, errors="replace"
    )
    file = ExportFile(secrets.randbits(63), kind.name, run_season, header)
    records = assemble_records(lines.filter("line_id > 0"), line_end)
    upload_id = F.lit(file.upload_id).cast("bigint").alias("upload_id")
    return Exports([file], records.select(upload_id, "line_id", "raw_line"))


def store_exports(store: Store, exports: Exports) -> None:
    """Store the files byte for byte, overwriting the partition for each kind and run season.

    Each file is stored as one header row plus one row per line.
    """
    headers = exports.headers
    lines = exports.lines_with(headers.drop("header_line"))
    _inputs_table(store).replace(lines.unionByName(headers, allowMissingColumns=True))


def read_stored_exports(store: Store, *kind_and_season) -> Exports:
    """Read all stored files, or only the one for the given kind and run season."""
    table = _inputs_table(store)
    df = table.read_partition(*kind_and_season) if kind_and_season else table.read()
    return Exports(
        _collect_export_files(df.filter("line_id IS NULL")),
        df.filter("line_id IS NOT NULL").select("upload_id", "line_id", "raw_line"),
    )


def _collect_export_files(headers: DataFrame) -> list[ExportFile]:
    return [ExportFile(*row) for row in headers.select(*ExportFile._fields).collect()]


def _inputs_table(store: Store) -> PartitionedTable:
    return store.table("inputs", "kind", "run_season")
