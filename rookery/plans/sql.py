"""Shared DuckDB fragments for the reference SQL kept beside each job.

The reference SQL states, in plain SQL over the tables registered as views
(``matches``, ``players``, ``responses``, ``titles``), what a job returns. The
tests run it with DuckDB and compare it with the Spark job's rows.
"""

# Games as edges: opening name, lower-cased ends, result words, result in the text.
EDGES_CTE = r"""edges AS (
    SELECT regexp_extract(regexp_extract(eco, '[^/]*$'), '^([^0-9]*)', 1) AS eco,
           pgn,
           lower(struct_extract(white, 'username')) AS src,
           struct_extract(white, 'result') AS w_result,
           lower(struct_extract(black, 'username')) AS dst,
           struct_extract(black, 'result') AS b_result,
           regexp_extract(pgn, '1\. .*(1-0|0-1|1/2-1/2)', 1) AS final_result
    FROM matches
)"""

# Profiles as vertices keyed by the stored name, country cut to its code.
VERTICES_CTE = r"""vertices AS (
    SELECT player_id, username AS id, title, status,
           regexp_extract(country, '[^/]*$') AS country,
           followers, is_streamer, joined
    FROM players
)"""

# Each edge with the vertex rows of both ends.
TRIPLETS_CTE = r"""triplets AS (
    SELECT e.src, e.dst, e.eco, e.w_result, e.b_result,
           w.player_id AS w_player_id, w.title AS w_title, w.country AS w_country,
           w.joined AS w_joined, w.followers AS w_followers,
           b.player_id AS b_player_id, b.country AS b_country,
           b.joined AS b_joined, b.followers AS b_followers
    FROM edges e
    JOIN vertices w ON e.src = w.id
    JOIN vertices b ON e.dst = b.id
)"""

GRAPH_CTES = f"{EDGES_CTE},\n{VERTICES_CTE},\n{TRIPLETS_CTE}"
