"""Raw monthly payment files, landed as nine nullable text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitas.schemas import STAGING


def staging_csv_options(sep: str = ";", encoding: str = "ISO-8859-1", header: bool = True) -> dict[str, str]:
    """CSV options that keep every value as delivered: no inference, trimming or re-casing.

    A line with more or fewer than nine fields stops the read with an error that shows it: cut or
    shifted values would load as if they were right. Spark's reader cannot tell an empty field from a missing one, so both come back as null.
    """
    return {
        "sep": sep,
        "encoding": encoding,
        # Standard CSV quoting: a quote inside a quoted value is written twice.
        "quote": '"',
        "escape": '"',
        "header": str(header).lower(),
        "inferSchema": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
        "multiLine": "false",
    }


def read_staging(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    header: bool = True,
) -> DataFrame:
    """Read every delimited file under ``path`` into the declared nine-column text schema.

    Files are split across tasks by the file source, so the read scales with the number of
    files and their size; nothing is parsed or typed here (the load does that).
    """
    return spark.read.schema(STAGING).options(**staging_csv_options(sep, encoding, header)).csv(path)
