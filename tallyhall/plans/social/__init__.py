"""Social network jobs: processing the log of likes, comments and shares, and the graphs derived from it."""
