"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Each operator has its own module and takes DataFrames; ``jobs`` runs the operators on a directory of tables.
The rest of the library does not depend on this package.
"""
