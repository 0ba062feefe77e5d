"""Operators of a training-data pipeline: sharding, token counts, text
fingerprints, toxicity, language spans, chat formatting, sub-word encoding,
near-duplicate joins, benchmark decontamination and WARC archives.

Nothing else in the library imports this package."""
