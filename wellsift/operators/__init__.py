"""General-purpose operators for wide tables.

A fitted operator is a frozen dataclass: `fit` runs a fixed number of Spark jobs for all columns together,
and `apply` maps a DataFrame to a DataFrame. Numeric columns must be finite or null; use
`functions.numbers.finite_or_null` to ensure this.
"""
