"""Models trained on the rental tables: prices, cancellations, ratings, demand and preferences."""
