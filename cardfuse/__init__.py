"""cardfuse: card-payment data fusion and analytics on Spark.

The library reads a bank's transaction feed, card and card-holder extracts,
fraud labels (as rows and as raw JSON files) and merchant-category code files,
reconciles their keys and enriches every transaction through left lookup joins
with explicit rules for repeated keys, clashing column names and misses.
Around that core it offers data-quality audits, windowed and approximate
analytics, dimension upserts, fraud models and Structured Streaming jobs.

Every function takes and returns DataFrames; nothing collects table data to
the Spark driver.
"""

__version__ = "0.1.0"
