"""graphloom: link-graph analytics on Spark DataFrames.

Crawled product pages become crawl records, node and edge tables; sparse
matrices and vectors are (row, col, val) and (i, val) DataFrames; PageRank and
Markov clustering are iterative Spark jobs over them.
"""

__version__ = "0.1.0"
