"""Operators that prepare text, vectors and web captures as model training data."""
