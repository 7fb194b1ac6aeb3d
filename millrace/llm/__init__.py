"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions unless their own documentation says otherwise:

- Null text is treated as empty, invalid UTF-8 is decoded as U+FFFD, and text is never truncated.
- Ids may be null or duplicated. Rows are identified by the combination of id and text.
- An output column overwrites an input column of the same name. All other columns are unchanged, whatever their names.
- An empty input produces an empty result with the usual schema.
- Most operators scan their input more than once, so pass a materialized table rather than an expensive query plan.
  Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
