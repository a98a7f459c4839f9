"""ledgerlight: fraud analytics over card-transaction feeds, written as Spark jobs.

The library turns raw landing files into a bronze table, enriches every
transaction with time, age, night and distance features (silver), summarises
fraud rates into marts (gold) and publishes those marts to any table store
Spark can write to.  Around that core it offers per-card and per-merchant
behaviour reports, label maintenance from later fraud findings, streaming
variants of ingest and counting, graph and model jobs.

Everything is expressed with DataFrame operations so that Catalyst can prune
columns, push filters into scans and plan partial aggregation.
"""

__version__ = "0.1.0"
