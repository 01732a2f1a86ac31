"""Container logs: searches, rates, request statistics and retention."""
