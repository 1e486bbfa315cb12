"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, all operators follow these rules:

- Null text is treated as an empty string, and long texts are never truncated.
- Empty input produces empty output.
- Other columns pass through unchanged, regardless of name or value, except that an output column
  overwrites an input column of the same name.
- Rows with the same ``doc_id`` and text are treated as one document, and each gets its result.

Whitening and the top-k search take embeddings instead; see :mod:`floorsift.llm.vectors`.
"""
