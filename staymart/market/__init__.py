"""Market-level reports: standard analyses, supply, availability and dashboard marts."""
