"""CSV sinks and reloads for the cleaned tables and published reports.

Writers keep text exactly as it is (no trimming of surrounding white space)
and replace earlier output through Spark's overwrite mode: the old files are
removed when the job starts and the new ones appear only when the job
commits, so a table never mixes old and new files and a rerun after a stop
writes it again. Paths go through the Hadoop FileSystem API, so they may be
local folders or shared cluster storage.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession

from termwise.config import require_checkpoint_dir
from termwise.schemas import restore_types
from termwise.sources.raw import read_text_csv

ROWS_PER_FILE = 2_000_000
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write a headered multi-part CSV folder, replacing any earlier output.

    The parts are compressed (gzip), which makes them several times smaller.
    Such a part is read by one task, so none gets more than ROWS_PER_FILE rows.
    """
    df.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS, compression="gzip", maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def write_report_csv(df: DataFrame, path: str, grows_with_data: bool = False) -> None:
    """Write an already sorted report as one ordered headered CSV file in its own folder.

    A single file needs a single writer. For reports that grow with the data
    (one row per student), the range-partitioned sort first runs in parallel
    and its sorted partitions are checkpointed to the session's checkpoint
    folder; the one writer then only streams them in partition order. Small
    reports (one row per course, semester or department) are sorted and
    written in one step.
    """
    if grows_with_data:
        require_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    df.coalesce(1).write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)


def write_single_csv_file(spark: SparkSession, columns: list[str], rows: list, file_path: str) -> None:
    """Write a few rows as one plain headered CSV file named ``file_path``.

    The file is created (or overwritten) in one piece through the Hadoop
    FileSystem API.
    """
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(columns)
    for row in rows:
        writer.writerow(["" if v is None else v for v in row])
    fs, target = _fs(spark, file_path)
    stream = fs.create(target, True)
    try:
        stream.write(bytearray(buf.getvalue().encode("utf-8")))
    finally:
        stream.close()


def read_typed_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Reload a written CSV table with each column's type restored by name.

    Every part file of the folder is read. Listed columns missing from the
    file are skipped; blank text comes back NULL.
    """
    return restore_types(read_text_csv(spark, path), columns)


def require_paths(spark: SparkSession, paths: dict[str, str]) -> None:
    """Fail, naming every missing one, unless all the named paths exist."""
    missing = [name for name, p in paths.items() if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError("missing published outputs: " + ", ".join(missing))
