"""Operators that prepare a text corpus for training a language model.

They share three conventions. A document has an integer `doc_id` and a `text`, and null text is
treated as empty. Token ids are encoded as binary values of little-endian unsigned 32-bit
integers. When an operator adds a column, it replaces any input column of the same name.

Nothing else in Hazeline imports this package.
"""
