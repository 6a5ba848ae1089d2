"""ledgerhouse: brokerage account warehouse, ledger reconciliation and rollups on Spark.

The package is organised by role:

* ``functions`` - column expressions (hash keys, amount gaps, field diffs, periods, seeded draws).
* ``sources``   - table schemas, readers with declared schemas, versioned table writes, JDBC sync.
* ``operators`` - DataFrame-in, DataFrame-out transforms (vault, analytics, reconciliation,
  rollup, sequence cleaning, constraint checks, data generation).
* ``plans``     - whole jobs that read a folder of raw tables, run operators and write results.
* ``streaming`` - the Structured Streaming rollup.
"""

__version__ = "0.1.0"
