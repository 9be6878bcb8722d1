"""Operators that turn a raw text corpus into training data for language models.

The rest of rankloom does not depend on this subpackage. See ``README.md`` in this directory for a
description of each operator. All operators follow the same conventions:

- Texts are never truncated. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
- Metric operators return one row per input row, including duplicate rows and null ids, with the
  id column and their own output columns. Other input columns are ignored, regardless of name.
- Filtering operators (``filter_by_*``, ``deduplicate_by_*``, ``resample``) return input rows with
  exactly the input columns.
- Empty input produces an empty result with the usual schema.
- Intermediate tables that a result depends on are written to the caller's ``scratch`` if provided,
  or to a new directory under ``spark.checkpoint.dir``. All other intermediates are deleted.
"""
