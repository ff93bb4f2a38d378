"""DataFrame-to-DataFrame operators over match and request data."""
