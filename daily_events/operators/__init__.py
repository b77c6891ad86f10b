"""DataFrame operators: the transform, views and distributed statistics."""
