"""tillroll: incremental retail analytics on Spark over plain Parquet tables.

Raw arrival ledgers are landed append-only, new rows are typed, validated and
de-duplicated into a clean fact and type-2 dimension histories, and business
marts (monthly sales by category, customer churn) are maintained from them.
Everything is expressed with the DataFrame API so Catalyst plans it.
"""

__version__ = "0.1.0"
