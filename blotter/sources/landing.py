"""Read delivery rows (``file_name``, ``line_no``, ``line_text``) and write them as landing files."""

import posixpath
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import INCIDENT_COLUMNS
from blotter.sources.datasets import read_dataset
from blotter.storage import UniqueDirectory

# Globs for a dataset's full export and its redelivered years.
EXPORT_GLOB = "landing/*.csv"
RESEND_GLOB = "resend/*.csv"
ALL_CSV_GLOB = "**.csv"

# About 100 MB of incident records.
LINES_PER_CHUNK = 500_000

_GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def file_name_matches(pattern: str) -> Column:
    """Return whether ``file_name`` matches a glob. Only ``**`` matches across directories."""
    parts = re.split(r"(\*\*|\*|\?)", pattern)
    regex = "".join(_GLOB_TO_REGEX.get(part, re.escape(part)) for part in parts)
    name = F.col("file_name")
    return name.startswith(parts[0]) & name.rlike(rf"(?s)^{regex}\z")


def read_delivery(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    """Read a dataset's delivered lines for the files that match a glob."""
    return read_dataset(spark, data_dir, "landing_lines").filter(
        file_name_matches(pattern)
    )


def is_record() -> Column:
    """Return whether a line is a data record, i.e. neither empty nor a header."""
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def file_year() -> Column:
    """Extract the export year from ``file_name``, or return null if it has none."""
    digits = F.regexp_extract("file_name", r"incidents_(\d{4})[^/]*\z", 1)
    return F.nullif(digits, F.lit("")).cast("int")


@dataclass(frozen=True)
class LandedFiles:
    """Files written by :func:`land_files`, as ``piece=N/folder=FOLDER/name=NAME/part-*``."""

    root: UniqueDirectory

    def pattern(self, source_glob: str) -> str:
        """Translate a glob over file names in one source directory into a landing path glob.

        A ``**`` in the file name also matches subdirectories.
        """
        folder, name = posixpath.split(source_glob)
        partitions = [(folder or ".", name.replace("**", "*"))]
        prefix, globstar, suffix = name.partition("**")
        if globstar:
            partitions.append(
                (posixpath.join(folder, f"{prefix or '[^.]'}*"), f"*{suffix}")
            )
        globs = ",".join(
            f"folder={dir_glob.replace('/', '%2F')}/name={name_glob}"
            for dir_glob, name_glob in partitions
        )
        return f"{self.root.path}/piece=*/" + (f"{{{globs}}}" if globstar else globs)

    @property
    def all_files(self) -> str:
        """Glob that matches all landed files."""
        return f"{self.root.path}/piece=*/folder=*/name=*"

    def clear(self) -> None:
        """Remove the landed files."""
        self.root.remove()


def original_file_name(landed_uri: Column) -> Column:
    """Recover the source file name from a landed file's URI. Other URIs are returned unchanged."""
    name = F.regexp_replace(
        landed_uri, r"^.*/folder=(?:\./)?(.*?)name=([^/]*)/[^/]*\z", "$1$2"
    )
    # The name was escaped once as a partition value and once more as part of the URI.
    return F.when(name == landed_uri, name).otherwise(
        _percent_decode(_percent_decode(name))
    )


def land_files(lines: DataFrame, lines_per_piece: int = LINES_PER_CHUNK) -> LandedFiles:
    """Write delivered lines to text files in a new shared directory, preserving line order.

    Large files are split into chunks, each with its own header, so that no task has to write
    more than ``lines_per_piece`` lines of one file.
    """
    lines = lines.withColumn("piece", F.floor((F.col("line_no") - 1) / lines_per_piece))
    source_header = F.max(F.when(F.col("line_no") == 1, F.col("line_text")))
    headers = lines.groupBy("file_name", "piece").agg(
        F.lit(1).alias("line_no"),
        F.coalesce(source_header, F.lit(",".join(INCIDENT_COLUMNS))).alias("line_text"),
    )
    folder = F.regexp_extract("file_name", "(?s)^(.*)/", 1)
    partition_cols = ["piece", "folder", "name"]
    # Readers strip one trailing CR, so terminate a line with CRLF if its content ends in CR.
    text = F.col("line_text")
    root = UniqueDirectory(lines.sparkSession, "landing")
    (
        lines.filter(F.col("line_no") > 1)
        .unionByName(headers)
        .withColumn("folder", F.coalesce(F.nullif(folder, F.lit("")), F.lit(".")))
        .withColumn("name", F.substring_index("file_name", "/", -1))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(
            *partition_cols,
            F.when(text.endswith("\r"), F.concat(text, F.lit("\r"))).otherwise(text),
        )
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(root.path, lineSep="\n")
    )
    return LandedFiles(root)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
