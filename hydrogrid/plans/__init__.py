"""End-to-end jobs: relational model, scenario export, JSON Lines, SQL views, upserts."""
