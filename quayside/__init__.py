"""quayside: a Spark-native incremental retail warehouse.

Nightly changes of six operational tables land as JSON, are appended to
bronze history tables, reduced to current rows in silver tables and
published as a gold star schema (customer, product and shipper dimensions,
an order-line fact and a reporting view), followed by column checks.
Every step is a DataFrame plan; I/O sits at the edges.
"""

__version__ = "0.1.0"
