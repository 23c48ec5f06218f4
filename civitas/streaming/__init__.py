"""Structured Streaming jobs: continuous load of raw files and always-current counters.

None of them uses a watermark: a payment for an old reference month may arrive at any time
and must still count, so state is kept for every key ever seen (use the RocksDB state store
at scale, see :data:`civitas.session.RECOMMENDED_CONF`). Every job checkpoints its progress,
so a stopped query resumes where it left off, and every sink write is idempotent per batch.
"""

from civitas.streaming.counters import stream_beneficiary_counts, stream_state_month_totals
from civitas.streaming.loader import stream_load_payment_files

__all__ = ["stream_beneficiary_counts", "stream_load_payment_files", "stream_state_month_totals"]
