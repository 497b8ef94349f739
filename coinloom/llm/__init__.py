"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and a null id, source or host is treated as a regular value;
- text is never truncated, and invalid UTF-8 does not raise an error;
- each input row gets its own result, even with duplicate rows or ids;
- empty input produces an empty result with the usual schema;
- extra columns are passed through, and are overwritten by output columns of the same name.

Nothing else in Coinloom depends on this package.
"""
