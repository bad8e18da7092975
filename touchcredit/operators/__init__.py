"""DataFrame-to-DataFrame operators of the attribution domain."""
