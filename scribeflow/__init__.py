"""scribeflow: turn listing pages and caption files into a clean, validated,
retrieval-ready transcript corpus with Spark DataFrame jobs.

Layout:
  functions/  Column expressions (rewrites, URLs, WebVTT, word windows, hashing)
  sources/    table readers with declared schemas, crawl snapshots, saved HTML
  operators/  DataFrame -> DataFrame steps (HTML walker, dedup, catalog steps,
              contracts, chunking, similarity, quality flags)
  plans/      the catalog, transcript and chunk pipelines, reports and storage
  streaming/  incremental versions fed by Structured Streaming
  jobs/       one function of (spark, data_dir) per named job
"""

__version__ = "0.1.0"
