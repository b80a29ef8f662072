"""Jobs that prepare text for language-model training: deduplication, search, extraction,
fingerprints, scoring, mixing and packing. Nothing outside this package imports it."""
