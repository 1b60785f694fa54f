"""Iterative and end-to-end jobs: PageRank, Markov clustering, crawl reach, crawl-to-graph."""
