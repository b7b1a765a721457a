"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Row-wise operators add columns to their input, replacing any existing columns with the same names.
Other operators read only the columns they specify.
"""
