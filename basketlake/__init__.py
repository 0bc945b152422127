"""basketlake: retail basket analytics on Spark.

Lands raw sales, product, category and shopper files into a bronze/silver/gold
lake, computes cross-sell lists (products most often bought together) and
up-sell lists (best sellers a shopper has not bought yet) for every id in one
plan, and serves them by key. Everything is expressed with the DataFrame API so
Catalyst plans the joins, aggregations and shuffles.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
