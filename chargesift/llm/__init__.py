"""Prepare text for training language models: filter, deduplicate, scan, format and tokenize it.

Operators take a DataFrame of documents with a ``text`` column, plus ``doc_id`` or ``lang`` where
documented. Unless an operator's docstring says otherwise:

- null text is treated as an empty string, and text is always processed in full;
- there is one output row per input row, so null IDs and duplicate rows are preserved;
- empty input returns an empty DataFrame with the usual output schema;
- other columns are passed through, and an output column overwrites an input column of the same name.

Nothing else in the library imports this package.
"""
