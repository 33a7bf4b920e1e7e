"""DataFrame-to-DataFrame operators of the ordering and delivery domain."""
