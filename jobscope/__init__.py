"""jobscope: Spark jobs for job-market data.

The package turns stored job-listing pages and CSV batch files into one typed
table of postings, and reports on pay, demand, employers, locations and
keywords. Every operator is a DataFrame -> DataFrame function that composes
with ``DataFrame.transform``; the caller owns the SparkSession.

Layout:

* ``jobscope.schema``      -- posting columns, the fixed label sets
* ``jobscope.functions``   -- column expressions (salary, area, keywords,
                              CSV fields, exact rounding) and the HTML card
                              parser used inside ``mapInPandas``
* ``jobscope.sources``     -- readers and writers (Parquet tables, CSV
                              batches, taxonomy JSON, report folders)
* ``jobscope.operators``   -- the DataFrame operators (extract, merge,
                              derive, reports, reshape, quality, sketches,
                              models)
* ``jobscope.plans``       -- end-to-end jobs over a data folder
* ``jobscope.streaming``   -- Structured Streaming versions of the jobs
"""

__all__ = ["schema"]
