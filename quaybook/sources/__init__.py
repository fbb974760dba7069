"""Source table readers and storage for intermediate and published results."""
