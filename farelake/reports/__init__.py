"""Business reports. Each takes trips with the silver schema, stored or derived, and returns a DataFrame."""
