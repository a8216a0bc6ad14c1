"""CSV sinks and readers that round-trip values exactly.

Spark's CSV defaults trim white space and cut timestamps to milliseconds.
Here every field is quoted, white space is kept on both sides, timestamps
carry all six fractional digits and doubles are written in full precision,
so reading a folder back with the same schema returns the same rows (an
empty string may come back as null).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelflow.sources.tables import nan_to_null, require_columns

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "encoding": "UTF-8",
    # One task reads a whole file, as line breaks may stand inside fields.
    "maxRecordsPerFile": "500000",
}
# Times are read with one to nine fractional digits, or none; those after the sixth are cut off.
READ_OPTIONS = CSV_OPTIONS | dict.fromkeys(["timestampNTZFormat", "timestampFormat"], "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]") | {"mode": "FAILFAST"}
# Headers read at the same time.
HEADER_THREADS = 16


def write_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing earlier output.

    ``single_file`` gathers the rows into one file; use it only for small,
    bounded tables such as a statistics summary. Large tables take a fraction of
    the space with ``compression`` "gzip", which readers undo by the files' names.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS, compression=compression).csv(path)


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV, such as a raw feed or the output of :func:`write_csv`,
    with a declared schema.

    Columns are found by the names in each file's own header, so files may differ
    in order. Other columns are left out. A missing file or column is an error,
    and so is a value that doesn't fit its type. Files with the same header are
    read together.
    """
    reader = spark.read.options(**READ_OPTIONS)
    files = [unquote(file) for file in reader.csv(path).inputFiles()]
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        headers = list(pool.map(lambda file: tuple(spark.read.options(**READ_OPTIONS).csv(file).columns), files))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        if header:  # a file without a line holds no rows
            require_columns(list(header), schema, file)
            by_header.setdefault(header, []).append(file)
    types = {f.name: f.dataType for f in schema}
    tables = []
    for header, same in by_header.items():
        in_file = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])
        tables.append(spark.read.schema(in_file).options(**READ_OPTIONS).csv(same).select(schema.names))
    return nan_to_null(reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], schema))
