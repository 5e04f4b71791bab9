"""Preparing text corpora for language-model training: filtering, near-duplicate joins, mixing,
packing, token files, web archives, vector search, page text, sharding and quality scores.

Every operator takes DataFrames and returns DataFrames. Intermediate tables and files go to
the folder that ``spark.checkpoint.dir`` names, which all executors share.
"""
