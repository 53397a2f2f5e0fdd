"""Dashboard, customer, market basket and trend analytics built on staged sales and orders."""
