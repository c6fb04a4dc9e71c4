"""Models trained on the star schema."""
