"""DataFrame-to-DataFrame operators over raw quotes and stored rows."""
