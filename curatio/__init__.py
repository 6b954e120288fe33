"""curatio: playlist-exposure and curation-bias analytics on Spark.

The package turns crawled playlist data into a normalised exposure model and
measures how concentrated, diverse and divergent the exposure of nationalities,
genres and artists is, within user-curated playlists and between user-curated
and platform-curated (algorithmic) playlists.

Layout:
  functions/  column expressions (text cleaning, dates, statistics, vocabularies)
  sources/    declared schemas, readers, extract writers and table storage
  operators/  DataFrame -> DataFrame building blocks (cleaning, crawl flattening,
              the model, views, profiles and statistics)
  plans/      jobs that read source tables and compose operators end to end
  streaming/  Structured Streaming jobs that keep extracts and the model current
"""

__version__ = "0.1.0"
