"""Reports built on the star schema."""
