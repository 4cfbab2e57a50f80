"""Preparation of text corpora for language-model training.

Quality rules and classifiers, near-duplicate and repeated-passage removal,
benchmark decontamination, tokenization, token counts, sharding, chat
rendering and web-archive access. Nothing outside this package imports it.
"""
