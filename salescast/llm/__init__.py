"""LLM training data preparation: archives, filtering, deduplication, tokenization and sequence packing.

Document operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, including duplicate rows and rows with a null id;
- empty input produces an empty result with the usual schema;
- an output column overwrites an input column of the same name.

Nothing else in the library imports this package.
"""
