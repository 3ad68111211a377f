"""Text corpus preparation for language-model training: filtering, deduplication, scoring, formatting and packing.

Operators take DataFrames of documents with the columns `doc_id` and `text`, and read no other columns unless
documented. `jobs` applies each operator to the tables in a data directory. Nothing else in the library depends on
this package.
"""
