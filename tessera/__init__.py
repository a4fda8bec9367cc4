"""tessera: warehouse building blocks on PySpark.

The package turns raw operational feeds of a ride-hailing, wallet and
phone-loan business (change logs, payment rows, app envelopes, GPS pings,
dispatch logs, loan plans) into cleaned facts, snapshots, KPI cubes and data
checks.  Everything is expressed with the DataFrame API so that Catalyst plans
the work and the same code runs on a laptop or on a large cluster.

Layout:

* ``tessera.sources``   readers with declared schemas, and idempotent sinks
* ``tessera.functions`` Column helpers (time, text, geo, ratios, JSON)
* ``tessera.operators`` reusable DataFrame -> DataFrame operators
* ``tessera.plans``     the warehouse jobs, one function per published table
* ``tessera.streaming`` Structured Streaming forms of the incremental jobs
"""

__all__ = ["session"]
