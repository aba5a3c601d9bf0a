"""Operators that prepare text corpora for training language models.

Every operator is a function from DataFrame to DataFrame.  Operators that
run Python inside tasks need this package on the executors' Python path
(``--py-files`` or ``PYTHONPATH``).
"""
