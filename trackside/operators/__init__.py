"""DataFrame-to-DataFrame operators over messages, stop events and standard rows."""
