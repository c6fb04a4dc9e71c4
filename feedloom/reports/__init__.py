"""Reports on the star schema. Currencies are never converted or mixed."""
