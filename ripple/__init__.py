"""ripple: influence analytics over archives of social-media statuses, on Spark.

The library answers two questions about a large archive of collected statuses:

* who are the most retweeted authors (each original tweet's highest observed
  retweet counter, summed per author), and
* what does the network among them look like (the directed retweeter -> author
  graph, scored with PageRank).

Around those two products it offers the supporting jobs a data team needs:
parsing raw collector lines, reading and writing the text formats of earlier
runs, incremental and streaming maintenance of the rankings, data-quality
reports and approximate variants for very large archives.

Every operator is a plain function from DataFrames to DataFrames built from
Spark's own relational operators, so Catalyst and adaptive execution choose
the physical plan.  Sub-packages:

``functions``  column expressions (time parsing, token splitting, strict numbers)
``sources``    readers and writers for tables and the text formats
``operators``  DataFrame -> DataFrame building blocks (filters, rankings, graph, PageRank)
``plans``      end-to-end jobs and reports over a folder of tables
``streaming``  Structured Streaming versions of ingest and the rankings
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
