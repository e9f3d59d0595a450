"""Text corpus preparation for language models: cleaning, deduplication, mixing and packing.

Document operators read the `doc_id` and `text` columns. Operators that return the input rows
preserve all other columns, except that an output column replaces an input column of the same name.
"""
