"""tillroll: retail shop analytics on Spark.

Catalogue and stock reports, enriched orders, batch order processing,
sales and customer KPIs, the daily and monthly roll-ups from orders to
sales history, monthly revenue forecasts for many series at once, and
Structured Streaming forms of the roll-ups and of cart state.

Every report is a function from DataFrames to a DataFrame; nothing is
collected to the driver inside an operator.  ``tillroll.plans`` holds the
named reports and jobs, ``tillroll.operators`` the building blocks they
share, ``tillroll.functions`` column expressions, ``tillroll.sources`` the
table readers and writers and ``tillroll.streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
