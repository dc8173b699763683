"""Operators for preparing language-model training data: quality and toxicity scoring, exact
vector search, sequence packing, near-duplicate and repeated-passage detection, benchmark
decontamination, main-text extraction and personal-data detection."""
