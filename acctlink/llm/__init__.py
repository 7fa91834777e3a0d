"""Preparation of text corpora for training: repeats, mixing, privacy, search,
toxicity, contamination and token files. Nothing else in the library needs it."""
