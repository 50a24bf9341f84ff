"""Text corpus preparation for language model training: filtering, deduplication, mining, tokenization and storage.

A corpus is a DataFrame with a bigint `doc_id` and a string `text`. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- Every row is a document, even if its id is null or duplicated, and empty input produces an empty result.
- Other columns are never read. An output column overwrites an input column of the same name.
"""
