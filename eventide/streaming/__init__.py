"""Structured Streaming jobs over landing folders, with checkpoints and idempotent sinks.

Every job reads one or more landing folders (laid out like a tables folder), writes an
output folder and keeps its offsets and state under a checkpoint folder; a later run on the
same checkpoint resumes it. Each job's final output equals the batch form of the same query.

    runtime     reading landing folders, running a query, idempotent batch writes, state reads
    ingest      line ingestion and a fan-out to two sinks
    windows     event-time windows: minute totals, 10-second co-groups, ascending sums
    lateness    rows tagged against the running maximum of earlier event times
    metrics     strict integer conversion with named, observed metrics
    keyed       latest values (exportable, seedable), count windows, patterns with timeouts
    alerts      missing-heartbeat alerts with event-time deadlines
    files       new file names from a listing feed or a watched folder
    trading     quarantine, per-symbol matching engine, positions from committed state
    enrichment  trade enrichment: answer at once and correct once, or revise on late rows
"""
