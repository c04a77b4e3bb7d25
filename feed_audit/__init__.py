"""Quality checks for daily retail feeds on Spark.

Robots scrape sell-out and inventory reports from retailer sites for many clients. A
site sometimes returns a day twice or returns almost nothing. These jobs total the
scraped rows per client, provider and day, flag the days whose totals fall outside
interquartile-range fences of their series, load the flagged days into a star schema,
check the load and report what should be scraped again.
"""
