"""Rule checks on raw staging rows.

Each raw value is parsed once (:func:`typed_staging` adds the parsed values as columns) and
every declared rule is then a null or length test on the raw and parsed columns, gathered
into an array of (column, rule) violations per row. Listing the violations explodes that
array; selecting the good rows keeps those whose array is empty. Both are narrow,
shuffle-free steps, so the load never anti-joins the batch against its own error list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions.columns import is_blank, parse_amount, parse_code, parse_month, parse_person_id
from civitas.schemas import (
    MAX_MUNICIPALITY_NAME,
    MAX_PERSON_NAME,
    MAX_STATE,
    MAX_TAX_ID,
    STAGING_COLUMNS,
)

MISSING = "missing"
TOO_LONG = "too_long"
BAD_VALUE = "bad_value"

VIOLATION_COLUMNS = STAGING_COLUMNS + ("column_name", "rule")

# Parsed values carried next to the raw text: (parsed column, raw column, parser).
PARSED = (
    ("parsed_competence_month", "competence_month", parse_month),
    ("parsed_reference_month", "reference_month", parse_month),
    ("parsed_municipality_id", "municipality_id", parse_code),
    ("parsed_person_id", "person_id", parse_person_id),
    ("parsed_amount", "amount", parse_amount),
)
PARSED_COLUMNS = tuple(p[0] for p in PARSED)


def typed_staging(staging: DataFrame) -> DataFrame:
    """The raw columns plus each value parsed to its type (null where it does not parse)."""
    if set(PARSED_COLUMNS) <= set(staging.columns):
        return staging
    return staging.select("*", *[parser(raw).alias(name) for name, raw, parser in PARSED])


def _violation(condition: Column, column: str, rule: str) -> Column:
    return F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def _unparsed(raw: str, parsed: str) -> Column:
    return F.col(raw).isNotNull() & F.col(parsed).isNull()


def _rules() -> list[Column]:
    c = F.col
    rules = [
        # Checked on every row.
        _violation(c("municipality_id").isNull(), "municipality_id", MISSING),
        _violation(_unparsed("municipality_id", "parsed_municipality_id"), "municipality_id", BAD_VALUE),
        _violation(c("municipality_name").isNull(), "municipality_name", MISSING),
        _violation(F.length("municipality_name") > MAX_MUNICIPALITY_NAME, "municipality_name", TOO_LONG),
        _violation(c("state").isNull(), "state", MISSING),
        _violation(F.length("state") > MAX_STATE, "state", TOO_LONG),
    ]
    # Checked only when the row names a person.
    person_rules = [
        _violation(c("parsed_person_id").isNull(), "person_id", BAD_VALUE),
        _violation(c("person_name").isNull(), "person_name", MISSING),
        _violation(F.length("person_name") > MAX_PERSON_NAME, "person_name", TOO_LONG),
        _violation(F.length("tax_id") > MAX_TAX_ID, "tax_id", TOO_LONG),
        _violation(c("competence_month").isNull(), "competence_month", MISSING),
        _violation(_unparsed("competence_month", "parsed_competence_month"), "competence_month", BAD_VALUE),
        _violation(c("reference_month").isNull(), "reference_month", MISSING),
        _violation(_unparsed("reference_month", "parsed_reference_month"), "reference_month", BAD_VALUE),
        _violation(c("amount").isNull(), "amount", MISSING),
        _violation(_unparsed("amount", "parsed_amount"), "amount", BAD_VALUE),
    ]
    person_present = ~is_blank("person_id")
    return rules + [F.when(person_present, r) for r in person_rules]


def checked_staging(staging: DataFrame) -> DataFrame:
    """Raw columns, parsed values and ``violations``, an array of ``struct(column_name, rule)``."""
    typed = typed_staging(staging)
    if "violations" in typed.columns:
        return typed
    return typed.withColumn("violations", F.array_compact(F.array(*_rules())))


def check_staging_columns(staging: DataFrame) -> DataFrame:
    """One row per raw row occurrence, column and broken rule, carrying the nine raw values."""
    exploded = checked_staging(staging).select(*STAGING_COLUMNS, F.explode("violations").alias("v"))
    return exploded.select(*STAGING_COLUMNS, "v.column_name", "v.rule")


def good_rows(staging: DataFrame) -> DataFrame:
    """Rows that break no rule: the raw values with their parsed values."""
    checked = checked_staging(staging)
    return checked.where(F.size("violations") == 0).drop("violations")


def bad_rows(staging: DataFrame) -> DataFrame:
    """Raw rows that break at least one rule, unchanged, with their ``violations`` (what the load quarantines)."""
    checked = checked_staging(staging)
    return checked.where(F.size("violations") > 0).select(*STAGING_COLUMNS, "violations")


def violation_counts(quarantined: DataFrame) -> DataFrame:
    """Per load, column and rule, the number of quarantined rows that break it. Nothing is parsed again."""
    broken = quarantined.select("load_id", F.explode("violations").alias("v")).groupBy("load_id", "v.column_name", "v.rule")
    return broken.agg(F.count(F.lit(1)).alias("rows"))
