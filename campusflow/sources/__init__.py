"""Table schemas, typed scans, ingest, snapshots and layout conversion."""
