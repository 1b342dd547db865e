"""Training-data operators: scoring, de-duplication, mixing, packing, search and formatting of text corpora."""
