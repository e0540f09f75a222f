"""DataFrame-to-DataFrame operators over many books at once."""
