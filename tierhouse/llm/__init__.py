"""Text corpus preprocessing for LLM training: cleaning, deduplication, filtering, tokenization and sharding.

Operators take a DataFrame of documents with a ``text`` column and, where documents are compared, an
integer ``doc_id``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row produces a result, including duplicate rows and rows with a null or non-unique ``doc_id``;
- empty input produces an empty result with the usual output schema;
- other columns are never read, and any column with the same name as an output column is overwritten.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor reruns only its in-flight tasks.
"""
