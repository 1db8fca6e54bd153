"""ledgerlake: sales, inventory, workforce and elective-allocation analytics on Spark.

Subpackages:

* ``sources``   - declared schemas, raw-table readers and the table store.
* ``functions`` - column expressions (case-insensitive text, exact ratios, calendar).
* ``operators`` - reusable DataFrame operators (islands, pivots, history, stock, allocation).
* ``plans``     - the reports and jobs, each a function of (spark, dataset folder).
* ``streaming`` - the change-request inbox consumed as a Structured Streaming query.
"""

__version__ = "0.1.0"
