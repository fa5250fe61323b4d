"""Operators that prepare text for training language models.

Nothing else in the library depends on this subpackage. See ``queries`` for a built-in job that uses
the operators, and the README in this directory for their documentation.
"""
