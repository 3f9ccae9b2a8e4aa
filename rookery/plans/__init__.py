"""Jobs over a folder of tables, each taking ``(spark, tables_dir)``.

analyses  the seven graph analyses and the analyses beside them
reports   the report job (folders q1 to q7) and the chart series
crawl     crawl decoding, crawl paths, the download job and its restart
profiles  profile dedupe, validation and the keyed profiles table
moves     thinking time per move, and names for games without an opening
export    round trip of the dataset export
approx    approximate summaries
sql       shared fragments of the DuckDB reference SQL
"""
