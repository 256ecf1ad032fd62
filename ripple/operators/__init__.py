"""DataFrame-to-DataFrame building blocks: retweet views, rankings, the graph, PageRank, merges."""
