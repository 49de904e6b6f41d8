"""DataFrame operators of the ingest job: dedup, decode, validate, route, windows, panes, failures."""
