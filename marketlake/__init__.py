"""Product-catalogue pricing and share-price study on Apache Spark.

Raw CSV deliveries are landed, typed, deduplicated and validated, enriched
with price tiers and rolling stock measures, rolled up into marts and served
through filter, sort and paging operators.  Everything is built from lazy
DataFrame operations so that Spark plans and distributes the work.
"""
