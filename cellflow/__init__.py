"""cellflow: a Spark-native lakehouse for mobile-service customer data.

The package lands a messy customer feed (bronze), cleans and models it into
customer, location, device, service and payment tables (silver), checks their
quality, and builds business reports (gold) -- all as DataFrame jobs that
Catalyst plans and Spark executes across a cluster.

Layout:
    functions/  column expressions (text, phonetic codes, numbers, dates, payments)
    sources/    schemas, readers and writers for the feed and stored layers
    operators/  DataFrame -> DataFrame building blocks (cleaning, dedup, keys, checks, sketches, models)
    plans/      the staging, silver and gold table builders and the refresh jobs
    streaming/  Structured Streaming jobs over the feed and the engagement log
    jobs/       one function per named job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
