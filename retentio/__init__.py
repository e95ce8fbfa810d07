"""retentio: a customer-analytics warehouse on Spark.

Raw retail order lines (text exports or landed CSV files) are typed, split
into orders, customers, products and items, rolled up to one fact per
customer order, sequenced per customer, and summarised into lifetime value,
purchase gaps, churn status and value tiers. Business questions, data-quality
checks, cohort reports, approximate sketches, models and streaming refreshes
are built on those layers.

Every operator takes and returns Spark DataFrames and uses built-in Spark SQL
functions, so Catalyst plans the work and executors run it.
"""

__version__ = "0.1.0"
