"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also read ``lang`` and
``source``, and a few take web pages or embeddings instead. Unless an operator documents otherwise:

* it returns one row per input row, with all input columns followed by its output columns;
* an input column with the same name as an output column is overwritten, and no other name is reserved;
* a document is identified by the composite key of id and text. Rows with the same key are one document, and each
  of them gets that document's result. Null ids sort last;
* a null text has no words and stays null, texts are never truncated, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
