"""DataFrame-to-DataFrame jobs: validation, load, integrity, reports and counters."""
