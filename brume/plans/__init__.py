"""Multi-step jobs that read, check and write: loads, backfills, serving, compaction, ingest."""
