"""harborlens: ocean-shipment analytics on Apache Spark.

The library cleanses a raw shipment feed, models it as a small warehouse
(ports, shipments, costs), audits that warehouse, and produces the dashboard
reports: cost and lead time per origin port, the busiest destinations, the
most used routes and the split between freight, customs and inland costs.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans the whole job and the work is
spread over the cluster.
"""

__version__ = "0.1.0"
