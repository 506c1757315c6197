"""salesmart: a retail analytics engine built on Apache Spark.

Raw (bronze) customer, product, store, order and order-line tables are
validated and upserted into silver tables, turned into four gold marts
(revenue by category and month, store KPIs, product performance and RFM
customer segments), checked by a quality gate, reported on and published.
Every step is a lazy DataFrame transformation; only sinks and checks run
Spark actions.
"""

__version__ = "0.1.0"
