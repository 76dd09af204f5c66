"""Jobs that write: append to the log, rebuild or refresh the gameweek table, ingest runs."""
