"""DataFrame-to-DataFrame operators of an export."""
