"""civitas: Spark jobs for the payment records of a monthly cash-transfer programme.

The library lands raw monthly payment files, validates and loads them into three curated
tables (municipalities, persons, payments), answers parameterised reports over those tables,
and keeps per-municipality beneficiary counters current in batch or with Structured Streaming.

Layout:

- ``civitas.schemas``     declared schemas of the raw and curated tables
- ``civitas.session``     session settings the jobs are tuned for
- ``civitas.sources``     readers and writers of raw files and curated tables
- ``civitas.functions``   column expressions shared by the jobs (parsing, exact rounding, periods)
- ``civitas.operators``   DataFrame-to-DataFrame jobs: load, integrity, reports, counters
- ``civitas.plans``       end-to-end jobs over a table root: reports, loads, maintenance
- ``civitas.streaming``   Structured Streaming versions of the load and the counters
"""

__version__ = "0.1.0"
