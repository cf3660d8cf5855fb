"""Jobs that ingest each source system into bronze tables. All are safe to rerun if interrupted."""
