"""Job outputs that are replaced as a whole.

Every run writes its tables into a folder of its own,
``<output>/<table>/run=<run_id>``, and only then records a commit marker
``<output>/_commits/<stamp>-<run_id>``.  Readers take the newest committed
run, so a run stopped before, during or after writing is never seen half
written, and a rerun simply commits a newer complete version.  Nothing is
deleted: old versions stay until a retention policy outside the job removes
them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV options that keep text and times exactly: no trimming, microseconds kept, nulls told from
# empty texts, line breaks inside quotes.  Files are compressed; readers tell by the name's ending.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": '""',
    "nullValue": r"\N",
    "lineSep": "\n",
    "compression": "gzip",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": r"\N",
    "lineSep": "\n",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def new_run_id() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def run_path(output_dir: str, table: str, run_id: str) -> str:
    return f"{output_dir.rstrip('/')}/{table}/run={run_id}"


def write_table(df: DataFrame, output_dir: str, table: str, run_id: str, fmt: str = "csv",
                sort_by: str | None = None) -> str:
    """Writes one output table of a run (sorted by ``sort_by`` when given)."""
    path = run_path(output_dir, table, run_id)
    if sort_by is not None:
        df = df.orderBy(sort_by)
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def commit_run(spark: SparkSession, output_dir: str, run_id: str) -> None:
    """Marks a run's tables as complete; the newest marker names the current outputs."""
    stamp = f"{int(time.time() * 1000):015d}"
    fs, marker = _fs(spark, f"{output_dir.rstrip('/')}/_commits/{stamp}-{run_id}")
    out = fs.create(marker, False)
    out.write(bytearray(run_id.encode()))
    out.close()


def committed_runs(spark: SparkSession, output_dir: str) -> list[str]:
    """Committed run ids, oldest first."""
    fs, folder = _fs(spark, f"{output_dir.rstrip('/')}/_commits")
    if not fs.exists(folder):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder))
    return [n.split("-", 1)[1] for n in names if "-" in n]


def latest_run(spark: SparkSession, output_dir: str) -> str | None:
    runs = committed_runs(spark, output_dir)
    return runs[-1] if runs else None


def read_table_output(spark: SparkSession, output_dir: str, table: str, schema: StructType | None = None,
                      fmt: str = "csv", run_id: str | None = None) -> DataFrame:
    """Reads a table of the newest committed run that wrote it (or of ``run_id``)."""
    if run_id is None:
        for run_id in reversed(committed_runs(spark, output_dir)):
            fs, written = _fs(spark, run_path(output_dir, table, run_id))
            if fs.exists(written):
                break
        else:
            raise FileNotFoundError(f"no committed run under {output_dir} has the table {table}")
    path = run_path(output_dir, table, run_id)
    if fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    return spark.read.format(fmt).load(path)
