"""Data quality: profile and score staged flights, quarantine bad loads and validate the star schema."""
