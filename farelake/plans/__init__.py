"""Pipeline stages (bronze, silver, quality gate, gold) and their orchestration."""
