"""DataFrame -> DataFrame building blocks that chain with ``df.transform``."""
