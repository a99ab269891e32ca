"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` column and
a ``text`` column, and handles edge cases as follows:

* Null text is treated as empty. Text is never truncated, regardless of length.
* Invalid UTF-8 bytes are decoded as U+FFFD by character-level operators: the tokenizers, the
  language identifier and the secret scanner. All other operators use the raw bytes.
* Each row is a separate document, even if its ``doc_id`` is null or duplicated.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect the result, regardless of their names. Operators that return their
  input rows preserve these columns, unless an output column of the same name replaces them.

Nothing else in the library depends on this package.
"""
