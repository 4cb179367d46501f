"""ledgerline: order billing and analytics on Apache Spark.

Purchases arrive with their line items as JSON text and the product catalog
arrives as JSON documents.  ledgerline turns both into typed tables, matches
each purchased line to the catalog, totals what every client owes including
sales tax, and builds the reports, data-quality checks, incremental loads and
streaming jobs that sit around that billing core.

Every operator is a plain function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst and adaptive execution plan the work and
the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"

DEFAULT_GST_RATE = 1.03
"""Sales-tax multiplier applied to every line (1.03 means 3 % tax)."""
