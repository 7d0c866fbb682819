"""cardsentry: a Spark-native card-payment warehouse and fraud-reporting engine.

The package loads daily transaction files, passport blacklists and terminal
lists, checks them against client, account and card tables, keeps a versioned
(type-2) history of terminals, and reports four kinds of suspicious activity.
Every operator is a function from DataFrames to DataFrames; only the readers,
the writers and the daily job touch storage.
"""

__all__ = ["schemas"]
