"""DataFrame-to-DataFrame operators: joins, sparse matrices, graphs, crawl tables, clusters."""
