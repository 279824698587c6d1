"""Sales, buyer and product reports over the star schema."""
