"""Sales, customer and product reports over the four shop tables."""
