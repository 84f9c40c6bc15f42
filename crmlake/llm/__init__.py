"""Operators that prepare text corpora for language-model training.

Near and exact duplicate detection, line clean-up, language, toxicity and
secret scans, source mixing, tokenising, packing and vector search. Each
module holds one operator with a general interface and, beside it, the job
that applies it to the tables of a data folder.
"""
