"""Reports on fraud rates by segment and on how well the rules and scores detect fraud."""
