"""ledgerline: a Spark pipeline for an online shop's weekly sales feed.

It stages delivered CSV feed files into raw tables, cleans and validates
customers and orders (keeping rejected rows with their reasons), merges them
into curated tables with insert-if-absent, upsert and type-2 status history,
and builds the weekly report tables.  Every operator is a DataFrame function,
so Spark plans, shuffles and scales the work.
"""

__version__ = "0.1.0"
