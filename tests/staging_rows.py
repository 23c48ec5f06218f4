"""Small made-up raw batches used across the tests (names and ids are invented)."""

from __future__ import annotations

from civitas.schemas import STAGING

# Nine raw rows: a late payment within the year, a retroactive one, a name conflict,
# a repeated payment, a namesake in another state and a row without a person.
HAND_WORKED = [
    ("2024-01-01", "2023-12-01", "AA", "10", "ALFA", "T1", "1", "P ONE", "600,00"),
    ("2024-01-01", "2024-01-01", "AA", "10", "ALFA", "T1", "1", "P ONE", "600,00"),
    ("2024-01-01", "2024-01-01", "AA", "10", "ALFA", None, "2", "P TWO", "700,00"),
    ("2024-03-01", "2024-02-01", "AA", "10", "ALFA", "T1", "1", "P ONE", "600,00"),
    ("2024-06-01", "2024-06-01", "AA", "10", "ALFA", "T1", "1", "P UNO", "2100,00"),
    ("2024-06-01", "2024-06-01", "AA", "11", "BETA", None, "2", "P TWO", "500,00"),
    ("2024-06-01", "2024-06-01", "AA", "11", "BETA", None, "2", "P TWO", "500,00"),
    ("2024-01-01", "2024-01-01", "BB", "20", "ALFA", "T3", "3", "P THREE", "1000,00"),
    ("2024-01-01", "2024-01-01", "CC", "30", "GAMA", None, None, "P NONE", "650,00"),
]


def staging_frame(spark, rows):
    return spark.createDataFrame(rows, STAGING)
