"""Column-level helpers applied to whole vertex and edge tables."""
