"""Jobs over the stored tables: each reads its inputs from a data folder and
returns the result DataFrame (or writes its outputs), composing the operators."""
