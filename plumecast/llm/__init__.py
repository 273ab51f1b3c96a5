"""Preprocessing of raw web text into LLM training data. The rest of the library does not depend on this package."""
