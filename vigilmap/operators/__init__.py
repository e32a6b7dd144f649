"""DataFrame operators: cleaning, spatial joins, zone features, scoring,
reports, street networks, batch routing, navigation and models."""
