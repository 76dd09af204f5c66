"""DataFrame-to-DataFrame operators: snapshots, gameweeks, reports and audits."""
