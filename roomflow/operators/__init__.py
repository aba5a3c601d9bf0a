"""DataFrame-to-DataFrame operators.  Each works on batch and, where noted,
streaming input alike."""
