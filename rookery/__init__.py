"""rookery: PySpark analytics over online chess games and the players behind them.

The library turns stored chess API responses into game and profile tables, models
them as a directed graph (players are vertices, each game is an edge from White to
Black) and answers questions about openings, followers, countries, registration
cohorts, colours, importance and outcomes.

Layout:
    rookery.functions   Column expressions (name keys, URL tails, result parsing).
    rookery.sources     Table readers and writers with declared schemas.
    rookery.operators   DataFrame -> DataFrame building blocks (edges, graph, crawl).
    rookery.plans       Jobs over a folder of tables: analyses, crawl, reports.
    rookery.streaming   Structured Streaming versions of the running counts.
"""

__version__ = "0.1.0"
