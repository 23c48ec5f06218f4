"""All yearly reports in one run over the same state of the tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civitas.operators.reports import DEFAULT_YEAR
from civitas.plans import jobs
from civitas.sources.tables import scan_tables


def run_all_reports(
    spark: SparkSession, root: str, out_root: str, person_id: int, municipality_id: int, city: str, state: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write the twelve reports as tables ``<out_root>/<report>`` and return each one's number of rows.

    All read the version of the tables that is the newest at the start; loads that end meanwhile change none of
    them. ``city`` is the capital of ``state``. A further run with the same ``out_root`` replaces the tables.
    """
    tables = scan_tables(spark, root)
    of_year = {"year": year}
    reports = {
        "payment_history": partial(jobs.payment_history, person_id=person_id, municipality_id=municipality_id, **of_year),
        "state_concentration": partial(jobs.state_concentration, **of_year),
        "monthly_change_vs_state": partial(jobs.monthly_change_vs_state, city=city, state=state, **of_year),
        "continuous_dependency": partial(jobs.continuous_dependency, city=city, state=state, **of_year),
        "payment_outliers": partial(jobs.payment_outliers, **of_year),
        "high_spend_municipalities": jobs.high_spend_municipalities,
        "capital_vs_interior": partial(jobs.capital_vs_interior, state=state, capital=city, **of_year),
        "beneficiary_change": jobs.beneficiary_change,
        "median_beneficiaries": jobs.median_beneficiaries,
        "top_municipalities": jobs.top_municipalities,
        "payment_bands": jobs.payment_bands,
        "state_payment_stats": partial(jobs.state_payment_stats, **of_year),
    }
    counts = []
    for name, report in reports.items():
        path = f"{out_root.rstrip('/')}/{name}"
        rows = report(spark, tables)
        rows.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.schema(rows.schema).parquet(path).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")
