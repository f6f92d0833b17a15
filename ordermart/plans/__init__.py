"""Jobs of the warehouse: builders, loads, profiles, checks, views, questions."""
