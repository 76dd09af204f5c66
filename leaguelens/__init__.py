"""League standings analytics on Spark.

Ingests landed league payloads into an append-only snapshot log, assigns each
snapshot to a scoring period (gameweek) from a deadline calendar, keeps every
team's newest snapshot per gameweek, and reports on the result.  Everything is
a DataFrame transformation; only the jobs in ``leaguelens.plans`` and
``leaguelens.streaming`` write.
"""

__version__ = "0.1.0"
