"""DataFrame operators: cleaning, audits, accounting, logistics, marketing, quality, enrichment."""
