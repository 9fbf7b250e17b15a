"""bazaar: a Spark-native retail and logistics data mart.

The package loads raw marketplace tables (orders, order lines, customers,
products, sellers, locations, payments, reviews, warehouses, shipments and a
customer change feed), profiles and validates them, builds a star schema with
repeatable surrogate keys and Type 2 history, and answers analytic questions
about sales, customers, products, baskets and shipping.

Everything is a DataFrame -> DataFrame function, so Catalyst plans the work and
executors run it; only ``bazaar.sources`` touches files.
"""

__all__ = ["schemas", "settings"]
