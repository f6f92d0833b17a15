"""ordermart: an order analytics warehouse built as Spark jobs.

Raw marketplace feeds (orders, items, payments, reviews, customers,
geolocation, products, sellers, category names and curated market notes)
are profiled, modelled as a dimensional warehouse with stable surrogate
keys, merged into stored tables, validated, and queried through shared
metrics, views and named business questions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
