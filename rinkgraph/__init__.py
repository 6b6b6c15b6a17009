"""rinkgraph: build, link, query and model a sports-career knowledge graph on Spark.

The library turns raw player and season tables into a set of typed RDF-style
triples held as a DataFrame, links players to an external entity catalogue,
answers career and team questions over the merged graph, and trains and
evaluates a career-continuation model.  Every stage is a DataFrame job, so the
same code runs on a laptop and on a cluster.
"""

from rinkgraph.vocab import DEFAULT_VOCAB, Vocabulary

__all__ = ["DEFAULT_VOCAB", "Vocabulary"]
