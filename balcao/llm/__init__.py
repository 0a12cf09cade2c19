"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and encoding.

Every operator takes and returns DataFrames. Operators that add columns preserve all rows and all other columns,
and overwrite any existing column with the same name.
"""
