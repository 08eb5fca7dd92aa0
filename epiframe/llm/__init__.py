"""Preparation of text for language-model training: filtering, near-duplicate
and repeated-passage removal, decontamination, tokenization and packing, web
archives and nearest-neighbour search, all as Spark jobs."""
