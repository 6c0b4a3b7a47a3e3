"""storelens: e-commerce analytics and record pipelines on Apache Spark.

The package cleans and reconciles a shop's client, product, order, support
and web-session tables, validates and routes raw records from uploaded files
and from a message bus (batch or Structured Streaming), and computes revenue,
product, customer, support, web and data-quality reports as DataFrame
functions.

Layout:
    functions/  column expressions: exact rounding, dates, text, JSON checks
    operators/  reusable DataFrame operators: cleaning, record validation,
                distributed ranking
    sources/    readers and writers: landed files, bus messages, warehouse
    plans/      the analytics reports and batch jobs
    streaming/  the stream jobs over the message bus and file arrivals
"""

__version__ = "0.1.0"
