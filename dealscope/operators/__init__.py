"""DataFrame-to-DataFrame operators over the review history and its derivatives."""
