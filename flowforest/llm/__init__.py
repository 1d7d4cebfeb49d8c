"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they preserve all input rows and columns and add their own columns, overwriting any
with the same name. Empty input produces an empty result with the usual schema. Ids may be null or
duplicated: rows with the same id and text are treated as one document and get the same result.

Nothing else in the library depends on this subpackage.
"""
