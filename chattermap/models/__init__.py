"""Models trained on posts and the mention graph."""
