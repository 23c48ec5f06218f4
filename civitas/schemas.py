"""Declared schemas of the raw batch and of the curated tables.

Nothing is ever inferred: raw files are read as nine nullable text columns and typed by the
load, and curated tables are read back with these schemas.
"""

from pyspark.sql import types as T

# Raw monthly file, in delivery order: nine nullable text columns.
STAGING_COLUMNS = (
    "competence_month",
    "reference_month",
    "state",
    "municipality_id",
    "municipality_name",
    "tax_id",
    "person_id",
    "person_name",
    "amount",
)

STAGING = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])

MUNICIPALITIES = T.StructType(
    [
        T.StructField("municipality_id", T.IntegerType(), False),
        T.StructField("municipality_name", T.StringType(), False),
        T.StructField("state", T.StringType(), False),
    ]
)

PERSONS = T.StructType(
    [
        T.StructField("person_id", T.LongType(), False),
        T.StructField("person_name", T.StringType(), False),
        T.StructField("tax_id", T.StringType(), True),
    ]
)

AMOUNT = T.DecimalType(10, 2)
# Sums of amounts keep two places; Spark widens decimal(10,2) sums to decimal(20,2).
TOTAL = T.DecimalType(20, 2)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType(), False),
        T.StructField("competence_month", T.DateType(), False),
        T.StructField("reference_month", T.DateType(), False),
        T.StructField("municipality_id", T.IntegerType(), False),
        T.StructField("person_id", T.LongType(), False),
        T.StructField("amount", AMOUNT, False),
    ]
)

PAYMENT_COLUMNS = tuple(f.name for f in PAYMENTS.fields)
MUNICIPALITY_COLUMNS = tuple(f.name for f in MUNICIPALITIES.fields)
PERSON_COLUMNS = tuple(f.name for f in PERSONS.fields)

# Column limits declared by the registry and person tables.
MAX_MUNICIPALITY_NAME = 100
MAX_STATE = 2
MAX_PERSON_NAME = 150
MAX_TAX_ID = 14

# Distinct (code, person) pairs with a payment: the state behind the beneficiary counter.
PAIRS = T.StructType(
    [T.StructField("municipality_id", T.IntegerType(), False), T.StructField("person_id", T.LongType(), False)]
)

# Distinct beneficiaries of every code that was ever paid, registered or not.
COUNTERS = T.StructType(
    [T.StructField("municipality_id", T.IntegerType(), False), T.StructField("beneficiary_count", T.LongType(), False)]
)

# Raw rows that a load left out, as delivered, with the rules each of them breaks.
VIOLATIONS = T.ArrayType(
    T.StructType([T.StructField("column_name", T.StringType(), True), T.StructField("rule", T.StringType(), True)])
)
QUARANTINE = T.StructType([*STAGING.fields, T.StructField("violations", VIOLATIONS, True)])

# Decisions on requests to remove or renumber a code.
REQUEST_OUTCOMES = T.StructType(
    [
        T.StructField("municipality_id", T.IntegerType(), False),
        T.StructField("new_municipality_id", T.IntegerType(), True),
        T.StructField("outcome", T.StringType(), False),
        T.StructField("payments", T.LongType(), False),
    ]
)

# Social ids given up because another id names the same person.
MERGED_PERSONS = T.StructType(
    [
        T.StructField("person_id", T.LongType(), False),
        T.StructField("surviving_person_id", T.LongType(), False),
        T.StructField("moved_payments", T.LongType(), False),
    ]
)
