"""Operators that turn raw documents, pages and conversations into LLM training data.

All operators follow these conventions:

- Operators that annotate rows preserve all input columns. An output column overwrites an input
  column of the same name; no other names are reserved.
- IDs may be duplicated or null. When results are joined back to documents, rows with the same ID
  and text are treated as one document and get the same results. Null IDs sort last.
- Texts are never truncated, and empty input produces empty output.
- Data that is read more than once is first materialized in the shared checkpoint directory, so
  results survive executor loss.
"""
