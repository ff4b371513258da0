"""postgraph: author-word graphs and feature tables from short-post archives, on Spark.

The package turns raw JSON post archives into a weighted author-word bipartite graph
with dense integer ids (the input of a topic model), cleans and re-encodes saved
graphs, and joins topic vectors back to authors and follower-graph accounts.

Every job is a composition of DataFrame transformations built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters to the scan and picks join
strategies.  Subpackages:

- ``sources``: readers for the line layouts (posts, edges, vertex lists, topic rows,
  account ids, stop lists) and for Parquet tables of such lines.
- ``sinks``: writers for the same tab-separated layouts.
- ``functions``: column expressions and regular expressions shared by the jobs.
- ``operators``: the relational building blocks (parse, tokenize, tag, aggregate,
  number, join, analyse).
- ``plans``: end-to-end jobs and the named queries over a folder of tables.
- ``streaming``: Structured Streaming versions of the ingest and counting jobs.
"""

__version__ = "0.1.0"
