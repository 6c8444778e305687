"""Structured Streaming jobs that ingest the message queue and incrementally maintain tables.

Every job returns its started ``StreamingQuery``. Without an ``every`` trigger interval, a job processes the
available input and then stops; rerun it with the same checkpoint to resume. No job uses a
watermark, so late readings are never dropped.
"""
