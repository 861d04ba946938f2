"""Text corpus preparation for language-model training: filtering, deduplication, formatting and mixing.

Each module implements one DataFrame operator, and ``queries`` applies them to a folder of tables.
Operators that add columns return one row per input row and preserve all other columns. An output column replaces
any input column with the same name. Nothing else in the library depends on this package.
"""
