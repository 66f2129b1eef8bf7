"""Read export files with an explicit schema, and write tables that are overwritten on rerun."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions import json_records
from tillroll.operators.joins import join_lookup
from tillroll.sources.filesystem import Folder

logger = logging.getLogger(__name__)

# Matches Spark's data files, commit markers, checksums and staging directories.
_SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc,.spark-staging-*}"


@dataclass(frozen=True)
class FileSource:
    """The input files, folders or globs for one dataset."""

    paths: Sequence[str]
    schema: StructType
    file_format: str = "json"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the schema's columns. Blank JSON lines are dropped; malformed ones are all null."""
        reader = spark.read.format(self.file_format)
        if self.file_format != "json":
            return (
                reader.schema(self.schema)
                .load(list(self.paths))
                .select(self.schema.names)
            )
        return (
            reader.schema(json_records.parser_schema(self.schema))
            .options(lineSep="\n", **json_records.PARSER_OPTIONS)
            .load(list(self.paths))
            .filter(json_records.is_record(self.schema))
            .withColumn("_readable", json_records.is_object())
            .select(json_records.typed_fields(self.schema, F.col("_readable")))
        )


@dataclass(frozen=True)
class FileTarget:
    """The output folder for one table. ``file_count`` sets the number of files for small tables."""

    path: str
    file_format: str = "parquet"
    file_count: int | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back.

        Raises ``FileExistsError`` if the path contains anything other than Spark output, so a
        mistyped path cannot delete unrelated data.
        """
        if not Folder(df.sparkSession, self.path).holds_only(_SPARK_OUTPUT_GLOB):
            raise FileExistsError(
                f"'{self.path}' holds other files than an earlier output"
            )
        output_df = df if self.file_count is None else df.repartition(self.file_count)
        output_df.write.mode("overwrite").format(self.file_format).save(self.path)
        logger.info("wrote %s as %s", self.path, self.file_format)
        return (
            df.sparkSession.read.schema(df.schema)
            .format(self.file_format)
            .load(self.path)
        )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files as ``schemas.FILE_LINE_SCHEMA`` rows, with 1-based line numbers per file.

    Large files are read in parallel blocks. Lines are numbered within each block, then offset
    by the line count of the preceding blocks, so no single task has to sort or read a whole file.
    """
    lines = spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name",
            "block",
            (cumulative_lines - F.col("last_serial")).alias("shift"),
        )
    )
    return join_lookup(lines, block_offsets, "file_name", "block").select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def write_lines(lines: DataFrame, path: str) -> str:
    """Write archived export lines to a new folder as JSON Lines files and return its path."""
    lines.select("line_text").write.text(path)
    return path


def restore_exports(lines: DataFrame, path: str) -> list[str]:
    """Write export lines partitioned by ``file_name`` and return the sorted partition paths."""
    lines.select("file_name", "line_text").write.partitionBy("file_name").text(path)
    return [
        f"{path}/{name}"
        for name in Folder(lines.sparkSession, path).find("file_name=*")
    ]
