"""Text preprocessing operators for language model training. The rest of the library does not depend on them.

A documents table has a string ``text`` column and, if documents are compared or labelled, an integer ``doc_id``.
Unless documented otherwise, an operator returns one row per input row with its output columns added. Duplicate rows
get identical results, other columns pass through regardless of their names, an input column with the same name as an
output column is overwritten, and empty input produces empty output.
"""
