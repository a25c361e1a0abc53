"""LLM training data preparation: filtering, deduplication, PII masking and sequence packing.

Nothing else in the library depends on this package.

Row-wise operators preserve every input row, including duplicates, and add their output columns,
replacing any input column of the same name. Operators that compare rows identify a document by
both id and text, so ids may be duplicated or null. Empty input produces an empty DataFrame.
"""
