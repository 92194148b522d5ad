"""Prepare a text corpus for training a language model: filter, deduplicate, score and pack it.

Operators take a DataFrame of documents with `doc_id` and `text`, and follow these conventions:

* Null text is treated as empty, but stays null when an operator returns text.
* A row with a null `doc_id` is ordered by a surrogate id above 2**62, hashed from its text.
* Rows with the same id and text are treated as one document and all receive its result.
* Other columns pass through regardless of name, unless a result column has the same name.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
