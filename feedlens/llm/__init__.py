"""Training-corpus operators: cleaning, de-duplication, mixing, packing and search at corpus scale.

Each module holds one operator with a general interface over DataFrames;
``corpus_jobs`` applies them to whole tables.  Nothing else in the library
imports this package.
"""
