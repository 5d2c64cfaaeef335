"""Turn nested retail order documents into a checked snowflake warehouse with Spark.

The package reads order documents (Parquet, JSON Lines or a flattened CSV
extract), builds seven dimensions, a product-tag bridge and a sales fact with
repeatable surrogate keys, checks every table against its declared rules, and
loads only new rows.  Everything is expressed with DataFrame operations so that
Catalyst plans the work and it scales with the cluster.

Sub-packages:

* ``functions`` - column expressions (text clean-up, number and date typing).
* ``operators`` - reusable DataFrame steps (unnesting, first-appearance
  de-duplication, gapless keys, integrity checks).
* ``sources``   - readers and writers (Parquet, JSON Lines, CSV, JDBC).
* ``plans``     - the warehouse builders, loads and reports.
* ``streaming`` - Structured Streaming versions of the loads and reports.
"""

__version__ = "0.1.0"
