"""DataFrame-to-DataFrame operators over the change log and its companions."""
