"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. Operators that annotate documents preserve the input columns
and add their own, overwriting any with the same name, as ``withColumn`` does. Operators that scan their input more
than once require it to be deterministic, such as a materialized table.
"""
