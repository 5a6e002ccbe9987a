"""shelfwise: retail analytics on Apache Spark.

Cleans raw product, customer and order-line data, models it as a star schema,
answers the analytical questions a retailer asks of it (scorecards, cohorts,
RFM, Pareto, lifetime value, discount profitability, BI measures), builds
point-in-time churn features, trains and evaluates churn models with
``pyspark.ml`` and turns scores into retention actions.

Every operator is a function from DataFrames to DataFrames, so Catalyst sees
one logical plan per job and chooses the physical strategy.
"""

__version__ = "0.1.0"
