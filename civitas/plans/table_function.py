"""The municipality profile as a SQL table function, callable in a FROM clause."""

from __future__ import annotations

from pyspark.sql import SparkSession

from civitas.sources.versions import Snapshot, read_snapshot

PROFILE_FUNCTION = "municipality_profile"

# SQL body of the table function; {payments} and {municipalities} are what it reads them from.
PROFILE_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(code INT, year INT)
RETURNS TABLE (
    municipality_name STRING,
    state STRING,
    total_amount DECIMAL(20,2),
    beneficiaries BIGINT,
    mean_amount DOUBLE,
    first_month DATE,
    last_month DATE
)
RETURN
    SELECT m.municipality_name,
           m.state,
           CAST(SUM(p.amount) AS DECIMAL(20,2)),
           CAST(COUNT(DISTINCT p.person_id) AS BIGINT),
           CAST(SUM(p.amount) AS DOUBLE) / COUNT(*),
           MIN(p.reference_month),
           MAX(p.reference_month)
    FROM ({payments}) p
    JOIN ({municipalities}) m ON m.municipality_id = p.municipality_id
    WHERE p.municipality_id = code
      AND p.reference_month >= make_date(year, 1, 1)
      AND p.reference_month < make_date(year + 1, 1, 1)
    GROUP BY m.municipality_id, m.municipality_name, m.state
"""

# The rows of a table's current folders. The list of folders is read again at every call.
CURRENT_ROWS = """
    SELECT {columns} FROM parquet.`{root}/data/{table}`
    WHERE part IN (
        SELECT regexp_extract(folder, 'part=(.*)$', 1) FROM parquet.`{root}/versions`
        WHERE version = (SELECT max(version) FROM parquet.`{root}/versions`) AND `table` = '{table}'
    )
"""


def _source(tables: Snapshot, table: str, columns: str) -> str:
    """SQL for the current rows of a table, those in files outside the usual layout included."""
    if not tables.version:
        return " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{tables.path(p)}`" for p in tables.of(table))
    if any(p.plain or p.folder.startswith("/") or "://" in p.folder for p in tables.of(table)):
        raise ValueError(f"{tables.root} reads {table} from files outside its own folders; copy them with write_tables first")
    return CURRENT_ROWS.format(columns=columns, root=tables.root, table=table)


def register_profile_function(
    spark: SparkSession,
    root: str,
    name: str = PROFILE_FUNCTION,
) -> str:
    """Register ``name(code, year)`` returning the municipality profile rows.

    The function looks up the current folders of the tables under ``root`` when it is called,
    so it always sees the newest version and needs no views. An unknown code or a year without payments returns no row.
    """
    tables = read_snapshot(spark, root)
    payments = _source(tables, "payments", "municipality_id, person_id, reference_month, amount")
    municipalities = _source(tables, "municipalities", "municipality_id, municipality_name, state")
    spark.sql(PROFILE_FUNCTION_SQL.format(name=name, payments=payments, municipalities=municipalities))
    return name
