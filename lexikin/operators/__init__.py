"""DataFrame transformations that derive counts, associations and similarities from corpus lines."""
