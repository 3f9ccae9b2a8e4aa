"""DataFrame -> DataFrame building blocks.

edges     games as edges from White to Black, profiles as vertices, filters,
          counts, rankings and shares
graph     the player graph: triplets, degrees, PageRank, components, hop distance
skew      joins that stay balanced when one key holds many rows
profiles  profile identity, validation and refetch changes
crawl     the crawl over stored API documents, decoded with VARIANT
ingest    the crawl's steps one level at a time
"""
