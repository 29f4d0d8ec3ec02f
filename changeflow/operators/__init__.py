"""DataFrame transformations that work with any table and merge key."""
