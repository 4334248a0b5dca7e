"""Text corpus preprocessing for language model training.

All operators follow the same conventions. Null text is treated as an empty string, and invalid
UTF-8 bytes are decoded as U+FFFD. Text is never truncated. Each input row gets its own result, even
with duplicate rows, duplicate IDs or null IDs, and empty input produces empty output. Operators
that add columns overwrite input columns with the same names; filters leave all columns unchanged.
"""
