"""Training-data jobs for language models: cleaning, deduplication,
decontamination, scoring, mixing, formatting and packing of text tables."""
