"""Marketing and customer analytics as Spark DataFrame jobs.

The package turns raw marketing tables (posts, engagement snapshots, campaign
delivery, customers, purchases, products, influencers, audience flows and brand
accounts) into cleaned analysis tables and the reports built on them: content
performance, campaign return on spend, customer value and retention, market and
product breakdowns, data-quality profiles and a churn model.

Layout:
    sources    reading raw tables with declared schemas, writing tables
    functions  shared measures: exact half-away-from-zero rounding, safe ratios
    operators  DataFrame -> DataFrame transforms, one module per subject
    plans      jobs that take (spark, root) and run a whole report or load
    streaming  incremental versions of the engagement, order and spend loads
"""

__version__ = "0.1.0"
