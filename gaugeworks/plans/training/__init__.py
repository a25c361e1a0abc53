"""Train regression models from the wide-format export or directly from raw measurements."""
