"""Text preprocessing for language model training: filter, deduplicate, mix, tokenize and pack.

The operators share these conventions:

* A *document table* has an integer ``doc_id`` and a ``text``. Other columns may have any names.
  An operator that *adds* columns overwrites existing columns of the same name and keeps the rest.
* Null text is treated as an empty string, and text is never truncated.
* Every row is a document, even if its id is null or duplicated. Ties between documents are broken
  by the lowest id, with nulls last.
* Empty input produces an empty result with the usual schema.
* Randomness comes from hashing the data with a seed, so reruns and task retries are deterministic.
* Operators may scan their input more than once, so pass a materialized table. Their intermediate
  results are written to ``spark.checkpoint.dir``.
"""
